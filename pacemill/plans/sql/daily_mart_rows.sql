-- uses: steps_daily, load_daily, exercise_daily, exercise_daily_categorized, strength_daily
SELECT 'steps_daily' AS mart, subject_id, activity_date, NULL::VARCHAR AS label, steps AS amount
FROM steps_daily
UNION ALL
SELECT 'load_daily', subject_id, activity_date, NULL, load FROM load_daily
UNION ALL
SELECT 'exercise_daily', subject_id, activity_date, activity_name, duration_minutes
FROM exercise_daily
UNION ALL
SELECT 'exercise_daily_categorized', subject_id, activity_date, category, duration_minutes
FROM exercise_daily_categorized
UNION ALL
SELECT 'strength_daily', subject_id, activity_date, NULL, duration_minutes FROM strength_daily
