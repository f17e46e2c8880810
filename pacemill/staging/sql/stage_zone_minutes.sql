-- uses: winning_points
SELECT subject_id, start_text, heart_rate_zone, start_time, end_time, amount AS value
FROM winning_points
WHERE data_type = 'active_zone_minutes'
