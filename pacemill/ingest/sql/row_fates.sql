-- Every original and fetched row, with the turn of the window that deletes it, if any does.
-- uses: raw_points, fetched_points, loaded_windows
WITH all_rows AS (
  SELECT subject_id, data_type, civil_date, raw, loaded_at, NULL AS run_id, 0 AS turn
  FROM raw_points
  UNION ALL
  SELECT subject_id, data_type, civil_date, raw, loaded_at, run_id, turn FROM fetched_points
)
SELECT *, (SELECT min(w.turn) FROM loaded_windows w
           WHERE w.subject_id = r.subject_id AND w.data_type = r.data_type
             AND w.civil_day = r.civil_date AND w.turn > r.turn) AS deleted_in
FROM all_rows r
