-- uses: latest_week_days, report_days
WITH days AS (
  SELECT subject_id, strftime(activity_date, '%a') AS day_label, activity_date,
         coalesce(COLUMNS('_min$'), 0)::BIGINT, coalesce(load, 0) AS load, shown_acwr AS acwr
  FROM latest_week_days LEFT JOIN report_days USING (subject_id, activity_date)
)
FROM days
UNION ALL BY NAME
SELECT subject_id, 'Total' AS day_label, sum(COLUMNS('_min$|^load$'))::BIGINT
FROM days
GROUP BY subject_id
