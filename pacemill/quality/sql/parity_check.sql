-- uses: winning_points, steps_daily
WITH legacy AS (
  SELECT subject_id, civil_date AS activity_date, sum(amount)::BIGINT AS steps
  FROM winning_points
  WHERE data_type = 'steps' AND civil_date BETWEEN '2026-04-01' AND '2026-11-06'
  GROUP BY subject_id, civil_date
)
SELECT 'current' AS side, * FROM (FROM steps_daily EXCEPT FROM legacy)
UNION ALL
SELECT 'legacy', * FROM (FROM legacy EXCEPT FROM steps_daily)
