-- uses: steps_daily
WITH days AS (
  SELECT *, count(*) OVER (PARTITION BY subject_id, activity_date) AS times FROM steps_daily
), figures AS (
  SELECT subject_id, count(times) AS evaluated,
         [count(activity_date), count(*) FILTER (times = 1),
          count(*) FILTER (steps BETWEEN 0 AND 100000)] AS accepted,
         coalesce(max(activity_date) >= '2026-11-05', false) AS is_recent
  FROM subjects LEFT JOIN days USING (subject_id)
  GROUP BY subject_id
), row_rules AS (
  SELECT subject_id, unnest(['date_not_null', 'date_unique', 'steps_in_range']) AS rule_name,
         unnest(['COMPLETENESS', 'UNIQUENESS', 'VALIDITY']) AS dimension,
         evaluated AS evaluated_rows, unnest(accepted) AS passed_rows
  FROM figures
)
SELECT *, passed_rows / nullif(evaluated_rows, 0) AS pass_ratio,
       passed_rows = evaluated_rows AS passed
FROM row_rules
UNION ALL
SELECT subject_id, 'recent_data', 'FRESHNESS', NULL, NULL, NULL, is_recent FROM figures
