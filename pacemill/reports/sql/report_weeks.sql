SELECT subject_id, DATE '2026-11-08' - 7 * n::INTEGER AS week_start, n::INTEGER AS week_no,
       week_start || ' 〜 ' || strftime(week_start + 6, '%m-%d') AS week_label
FROM (SELECT subject_id, unnest(range(1, 27)) AS n FROM subjects)
