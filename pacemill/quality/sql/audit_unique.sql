-- uses: stage_steps, stage_zone_minutes, stage_exercise, steps_daily
SELECT *, count(*) AS occurrences
FROM (SELECT 'stage_steps' AS model, subject_id, start_time AS key_time,
             NULL::VARCHAR AS key_label, NULL::DATE AS key_date
      FROM stage_steps WHERE start_time IS NOT NULL
      UNION ALL
      SELECT 'stage_zone_minutes', subject_id, start_time, heart_rate_zone, NULL
      FROM stage_zone_minutes WHERE start_time IS NOT NULL AND heart_rate_zone IS NOT NULL
      UNION ALL
      SELECT 'stage_exercise', subject_id, start_time, exercise_type, NULL
      FROM stage_exercise WHERE start_time IS NOT NULL AND exercise_type IS NOT NULL
      UNION ALL
      SELECT 'steps_daily', subject_id, NULL, NULL, activity_date FROM steps_daily)
GROUP BY ALL
HAVING count(*) > 1
