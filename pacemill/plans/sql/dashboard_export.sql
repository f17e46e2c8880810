-- uses: mart_rows, week_kpi, week_load, week_category_grid, week_summary, acwr_trend
-- uses: exercise_trend, steps_trend, strength_overview
WITH exported AS (
  SELECT mart AS dataset, subject_id FROM mart_rows
  UNION ALL SELECT 'week_kpi', subject_id FROM week_kpi
  UNION ALL SELECT 'week_load', subject_id FROM week_load
  UNION ALL SELECT 'week_category_grid', subject_id FROM week_category_grid
  UNION ALL SELECT 'week_summary', subject_id FROM week_summary
  UNION ALL SELECT 'acwr_trend', subject_id FROM acwr_trend
  UNION ALL SELECT 'exercise_trend', subject_id FROM exercise_trend
  UNION ALL SELECT 'steps_trend', subject_id FROM steps_trend
  UNION ALL SELECT 'strength_overview', subject_id FROM strength_overview
), datasets AS (
  SELECT unnest(['steps_daily', 'load_daily', 'exercise_daily', 'exercise_daily_categorized',
                 'strength_daily', 'exercise_weekly', 'exercise_monthly', 'strength_weekly',
                 'acwr_daily', 'strength_streak']) AS dataset,
         'mart' AS layer
  UNION ALL
  SELECT unnest(['week_kpi', 'week_load', 'week_category_grid', 'week_summary', 'acwr_trend',
                 'exercise_trend', 'steps_trend', 'strength_overview']),
         'page'
)
SELECT dataset, layer, count(subject_id) AS row_count, count(DISTINCT subject_id) AS subject_count
FROM datasets LEFT JOIN exported USING (dataset)
GROUP BY ALL
