-- uses: run_ranges, fetch_outcomes, fetch_pages
WITH costs AS (
  SELECT run_id, data_type, civil_day, outcome, sum(tries) AS tries, sum(wait_seconds) AS waited
  FROM fetch_outcomes JOIN fetch_pages USING (run_id, data_type, civil_day)
  GROUP BY ALL
)
SELECT run_id, subject_id,
       CASE WHEN rejected THEN 'rejected'
            WHEN bool_or(outcome = 'fail') THEN 'failed'
            ELSE 'complete' END AS status,
       count(outcome) AS planned_windows,
       count(*) FILTER (outcome = 'load') AS loaded_windows,
       count(*) FILTER (outcome = 'skip') AS skipped_windows,
       max(data_type) FILTER (outcome = 'fail') AS failed_type,
       max(civil_day) FILTER (outcome = 'fail') AS failed_day,
       coalesce(sum(tries) FILTER (outcome <> 'unreached'), 0)::BIGINT AS requests,
       coalesce(sum(waited) FILTER (outcome <> 'unreached'), 0)::BIGINT AS wait_seconds
FROM run_ranges LEFT JOIN costs USING (run_id)
GROUP BY run_id, subject_id, rejected
