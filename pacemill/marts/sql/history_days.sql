SELECT day::DATE AS activity_date
FROM generate_series(DATE '2026-04-01', DATE '2026-11-06', INTERVAL 1 DAY) AS days(day)
