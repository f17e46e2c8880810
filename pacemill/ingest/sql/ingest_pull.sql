-- uses: row_fates
SELECT subject_id, data_type, civil_date, count(*) AS stored_rows,
       last(run_id ORDER BY turn) AS last_run_id
FROM row_fates
WHERE deleted_in IS NULL
GROUP BY ALL
