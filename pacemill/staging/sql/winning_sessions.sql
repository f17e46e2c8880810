-- The version of each session that staging keeps.
-- uses: exercise_points
SELECT DISTINCT ON (subject_id, point_name) *
FROM exercise_points
ORDER BY update_time DESC NULLS LAST, raw
