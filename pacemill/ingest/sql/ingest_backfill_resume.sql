WITH backfills AS (FROM ingest_runs WHERE start_date IS NOT NULL)
SELECT subject_id, data_type, count(*) AS stored_rows,
       count(*) FILTER (civil_date IS NULL) AS undated_rows,
       count(DISTINCT civil_date) AS stored_days,
       min(civil_date) AS first_day, max(civil_date) AS last_day
FROM (WITH ingest_runs AS (FROM backfills) FROM ({{row_fates}}))
WHERE deleted_in IS NULL AND run_id IS NOT NULL
GROUP BY ALL
