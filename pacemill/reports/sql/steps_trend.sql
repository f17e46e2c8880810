-- uses: steps_daily
SELECT *, coalesce(steps >= 10000, false) AS meets_goal
FROM steps_daily
WHERE activity_date >= '2026-08-09'
