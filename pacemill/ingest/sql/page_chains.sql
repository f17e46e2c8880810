-- Every requested page with the body of its last used try.
-- uses: fetch_windows
WITH RECURSIVE numbered AS (
  SELECT *, row_number() OVER page AS try_no,
         count(*) FILTER (coalesce(status_code, 0) NOT IN (429, 500, 502, 503, 504))
           OVER (page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS finished
  FROM (SELECT DISTINCT * FROM api_responses)
  WINDOW page AS (PARTITION BY run_id, data_type, civil_day, page_token
                  ORDER BY attempt, response_id)
), used AS (
  SELECT run_id, data_type, civil_day, page_token, count(*) AS tries,
         last(response_id ORDER BY try_no) AS last_id,
         last(status_code ORDER BY try_no) AS last_status,
         try_cast(last(body ORDER BY try_no) AS JSON) AS doc,
         sum(CASE WHEN status_code IN (500, 502, 503, 504) THEN 5 * 2 ** (try_no - 1)
                  WHEN status_code = 429 AND regexp_full_match(retry_after, '-?\d+')
                    THEN coalesce(try_cast(retry_after AS BIGINT), 60)
                  WHEN status_code = 429 THEN 60 END) AS waited
  FROM numbered
  WHERE try_no <= 5 AND finished = 0
  GROUP BY ALL
), answers AS (
  SELECT *, coalesce(last_status BETWEEN 200 AND 299 AND json_type(doc) = 'OBJECT', false) AS ok,
         CASE WHEN ok THEN nullif(doc ->> 'nextPageToken', '') END AS next_token
  FROM used
), chain AS (
  SELECT run_id, data_type, civil_day, 1 AS page_no, NULL::VARCHAR AS token,
         []::VARCHAR[] AS seen, false AS repeated
  FROM fetch_windows
  UNION ALL
  SELECT run_id, data_type, civil_day, page_no + 1, next_token, list_append(seen, next_token),
         list_contains(seen, next_token)
  FROM chain JOIN answers USING (run_id, data_type, civil_day)
  WHERE token IS NOT DISTINCT FROM page_token AND next_token IS NOT NULL AND NOT repeated
)
SELECT c.run_id, c.data_type, c.civil_day, page_no, coalesce(tries, 0)::INTEGER AS tries,
       last_id AS response_id, last_status AS status_code, coalesce(ok, false) AS ok,
       coalesce(waited, 0)::BIGINT AS wait_seconds,
       coalesce(json_extract(doc, '$.dataPoints[*]'), []) AS elements
FROM chain c
LEFT JOIN answers a
  ON a.run_id = c.run_id AND a.data_type = c.data_type AND a.civil_day = c.civil_day
 AND token IS NOT DISTINCT FROM page_token AND NOT repeated
