-- uses: dated_sessions
SELECT subject_id, point_name, activity_date, duration_minutes, intensity, category
FROM dated_sessions
