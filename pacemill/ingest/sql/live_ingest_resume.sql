-- uses: fetch_windows, fetch_outcomes, fetch_pages, ingest_pull
SELECT run_id, data_type, civil_day, subject_id, outcome,
       if(outcome = 'unreached', 0, tries)::BIGINT AS requests,
       coalesce(stored_rows, 0) AS day_rows,
       CASE WHEN outcome <> 'unreached' THEN if(window_no <= 4, 1, 2) END AS finished_in
FROM fetch_windows
JOIN fetch_outcomes USING (run_id, data_type, civil_day)
JOIN (SELECT run_id, data_type, civil_day, sum(tries) AS tries FROM fetch_pages GROUP BY ALL)
  USING (run_id, data_type, civil_day)
LEFT JOIN (SELECT *, civil_date AS civil_day FROM ingest_pull)
  USING (subject_id, data_type, civil_day)
