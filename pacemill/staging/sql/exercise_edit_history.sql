-- uses: exercise_points
WITH versions AS (
  SELECT DISTINCT ON (subject_id, point_name, update_time) *
  FROM exercise_points
  WHERE point_name IS NOT NULL AND update_time IS NOT NULL
  ORDER BY raw
)
SELECT subject_id, point_name,
       (row_number() OVER edits)::INTEGER AS version_no,
       update_time AS valid_from,
       lead(update_time) OVER edits AS valid_to,
       activity_date, exercise_type, calories_kcal,
       activity_date IS DISTINCT FROM lag(activity_date, 1, activity_date) OVER edits AS moved_day
FROM versions
WINDOW edits AS (PARTITION BY subject_id, point_name ORDER BY update_time)
