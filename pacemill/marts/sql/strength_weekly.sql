-- uses: dated_sessions
WITH sundays AS (
  SELECT DATE '2026-03-29' + 7 * n::INTEGER AS week_start FROM range(32) AS weeks(n)
), spans AS (
  SELECT subject_id, min(activity_date) FILTER (category = 'strength') AS first_day,
         max(activity_date) AS last_day
  FROM dated_sessions
  GROUP BY ALL
)
SELECT spans.subject_id, week_start,
       count(s.category) AS sessions,
       count(DISTINCT s.activity_date) AS active_days,
       coalesce(sum(s.duration_minutes), 0)::BIGINT AS duration_minutes,
       coalesce(sum(s.calories_kcal), 0) AS calories_kcal,
       sessions >= 3 AS meets_target
FROM spans
JOIN sundays ON week_start BETWEEN first_day - 6 AND last_day
LEFT JOIN (FROM dated_sessions WHERE category = 'strength') s
  ON s.subject_id = spans.subject_id AND s.activity_date BETWEEN week_start AND week_start + 6
GROUP BY spans.subject_id, week_start
