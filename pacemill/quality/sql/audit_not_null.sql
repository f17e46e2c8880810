-- Dates, counts and filled measures cannot be null, which leaves labels and main amounts.
-- uses: mart_rows
SELECT mart, subject_id, activity_date AS period_start, label,
       concat_ws(',',
                 CASE WHEN mart LIKE 'exercise%' AND label IS NULL THEN 'activity_name' END,
                 CASE WHEN amount IS NOT NULL THEN NULL
                      WHEN mart = 'steps_daily' THEN 'steps'
                      WHEN mart = 'load_daily' THEN 'load'
                      ELSE 'duration_minutes' END) AS null_columns
FROM mart_rows
WHERE null_columns <> ''
