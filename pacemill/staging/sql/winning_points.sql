-- The copy of each step and zone point that staging keeps.
-- uses: amount_points
SELECT DISTINCT ON (data_type, subject_id, start_text, heart_rate_zone) *
FROM amount_points
WHERE data_type <> 'steps' OR (platform = 'FITBIT' AND start_text IS NOT NULL)
ORDER BY raw
