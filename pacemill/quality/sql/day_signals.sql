-- The freshness gate's figures for each day that has raw rows.
-- uses: amount_points, exercise_points
SELECT subject_id, activity_date,
       count(*) FILTER (data_type = 'steps' AND platform = 'FITBIT') AS step_rows,
       coalesce(sum(reported), 0)::BIGINT AS exercise_azm,
       count(*) FILTER (data_type = 'active_zone_minutes') AS azm_rows,
       CASE WHEN step_rows = 0 THEN 'steps_missing'
            WHEN azm_rows > 0 THEN 'ok'
            WHEN exercise_azm > 0 THEN 'azm_missing'
            ELSE 'zero_load' END AS status
FROM (SELECT subject_id, activity_date, data_type, platform, NULL AS reported FROM amount_points
      UNION ALL
      SELECT subject_id, activity_date, data_type, platform, active_zone_minutes
      FROM exercise_points)
WHERE activity_date BETWEEN '2026-04-01' AND '2026-11-06'
GROUP BY subject_id, activity_date
