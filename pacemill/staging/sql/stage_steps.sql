-- uses: winning_points
SELECT subject_id, start_text, start_time, end_time, amount AS steps
FROM winning_points
WHERE data_type = 'steps'
