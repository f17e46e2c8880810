-- The windows that replace a day, with their place in the order of applying.
-- uses: fetch_outcomes, fetch_windows, run_ranges
SELECT run_id, data_type, civil_day, subject_id, started_at, points,
       row_number() OVER (ORDER BY started_at, run_id, window_no) AS turn
FROM fetch_outcomes
JOIN fetch_windows USING (run_id, data_type, civil_day)
JOIN run_ranges USING (run_id, subject_id)
WHERE outcome = 'load'
