-- uses: fetch_outcomes, fetch_pages
WITH bodies AS (
  SELECT DISTINCT response_id, body,
         CASE WHEN regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END AS doc
  FROM api_responses
), chains AS (
  SELECT run_id, data_type, civil_day, max(page_no) AS page_no,
         count(doc ->> 'nextPageToken') FILTER (ok)
           > count(DISTINCT doc ->> 'nextPageToken') FILTER (ok) AS is_loop
  FROM fetch_pages LEFT JOIN bodies USING (response_id)
  GROUP BY ALL
)
SELECT run_id, data_type, civil_day, subject_id, outcome, page_no, response_id, p.status_code,
       CASE WHEN is_loop THEN 'token_loop'
            WHEN p.status_code IS NULL THEN 'no_answer'
            WHEN p.status_code BETWEEN 200 AND 299 THEN 'invalid_body'
            WHEN p.status_code IN (429, 500, 502, 503, 504) THEN 'gave_up'
            ELSE 'refused' END AS reason,
       doc ->> '$.error.message' AS api_message, left(body, 500) AS detail
FROM fetch_outcomes
JOIN chains USING (run_id, data_type, civil_day)
JOIN fetch_pages p USING (run_id, data_type, civil_day, page_no)
JOIN (SELECT run_id, subject_id FROM ingest_runs) USING (run_id)
LEFT JOIN bodies USING (response_id)
WHERE outcome IN ('skip', 'fail')
