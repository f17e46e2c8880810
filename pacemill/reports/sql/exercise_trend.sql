-- uses: exercise_periods, exercise_daily
SELECT *,
       (row_number() OVER (PARTITION BY subject_id, grain
                           ORDER BY period_start, activity_name NULLS LAST))::INTEGER AS row_no
FROM (FROM exercise_periods
      UNION ALL
      SELECT subject_id, 'day', activity_date, activity_name, duration_minutes
      FROM exercise_daily
      WHERE activity_date >= '2026-08-09')
