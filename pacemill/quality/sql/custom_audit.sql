-- uses: exercise_daily
SELECT *, bool_or(blocking) OVER (PARTITION BY subject_id) AS subject_blocked
FROM (SELECT 'plausible_minutes' AS audit_name, subject_id, activity_date, activity_name,
             true AS blocking
      FROM exercise_daily WHERE duration_minutes < 0 OR duration_minutes > 1440
      UNION ALL
      SELECT 'calories_with_distance', subject_id, activity_date, activity_name, false
      FROM exercise_daily WHERE distance_km > 0 AND calories_kcal IS NULL)
