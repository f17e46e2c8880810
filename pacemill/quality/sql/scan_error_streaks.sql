-- uses: scan_results
WITH last_jobs AS (
  SELECT subject_id, timezone('Asia/Tokyo', started_at)::DATE - DATE '2026-10-24' AS day_no,
         last(status ORDER BY started_at, job_id) AS status
  FROM scan_results
  GROUP BY ALL
), days AS (
  SELECT subject_id, day_no, status,
         day_no - coalesce(max(day_no) FILTER (status <> 'error')
                             OVER (PARTITION BY subject_id ORDER BY day_no), 0) AS unmeasured_for
  FROM (SELECT subject_id, unnest(range(1, 15)) AS day_no FROM subjects)
  LEFT JOIN last_jobs USING (subject_id, day_no)
)
SELECT subject_id,
       count(*) FILTER (status = 'pass') AS pass_days,
       count(*) FILTER (status = 'fail') AS fail_days,
       count(*) FILTER (unmeasured_for > 0) AS error_days,
       max(unmeasured_for) AS longest_error_days,
       arg_max(unmeasured_for, day_no) AS current_error_days
FROM days
GROUP BY subject_id
