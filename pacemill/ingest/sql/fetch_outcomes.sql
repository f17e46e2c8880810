-- uses: page_chains, fetch_windows
WITH judged AS (
  SELECT run_id, data_type, civil_day, window_no, sum(len(elements)) AS found,
         last(status_code ORDER BY page_no) AS last_status,
         CASE WHEN last(ok ORDER BY page_no) THEN 'load'
              WHEN last_status = 403 AND skippable THEN 'skip'
              ELSE 'fail' END AS own
  FROM page_chains JOIN fetch_windows USING (run_id, data_type, civil_day)
  GROUP BY run_id, data_type, civil_day, window_no, skippable
), reached AS (
  SELECT *, count(*) FILTER (own = 'fail')
              OVER (PARTITION BY run_id ORDER BY window_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS is_reached
  FROM judged
)
SELECT run_id, data_type, civil_day, if(is_reached, own, 'unreached') AS outcome,
       if(is_reached, last_status, NULL) AS status_code,
       if(outcome = 'load', found, 0)::BIGINT AS points
FROM reached
