-- uses: winning_sessions
SELECT subject_id, point_name, start_time, end_time, exercise_type, activity_name,
       active_duration_sec, calories_kcal, distance_mm, distance_km, steps, active_zone_minutes,
       notes, source_app
FROM winning_sessions
