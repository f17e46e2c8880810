-- uses: steps_daily
SELECT subject_id, range_start, DATE '2026-11-06' AS range_end, max(activity_date) AS last_seen
FROM (SELECT subject_id, unnest(['2026-11-06', '2026-10-31', '2026-04-01'])::DATE AS range_start
      FROM subjects)
LEFT JOIN steps_daily USING (subject_id)
GROUP BY subject_id, range_start
HAVING count(*) FILTER (activity_date >= range_start) = 0
