-- uses: loaded_windows, row_fates
SELECT w.run_id, w.data_type, civil_day, w.subject_id, count(deleted_in) AS deleted_rows,
       points AS inserted_rows
FROM loaded_windows w LEFT JOIN row_fates ON deleted_in = w.turn
GROUP BY ALL
