-- uses: observed_days, history_days, load_daily
WITH spans AS (
  SELECT subject_id, min(activity_date) AS first_day, max(activity_date) AS last_day
  FROM observed_days
  GROUP BY ALL
), days AS (
  SELECT subject_id, activity_date, activity_date - first_day + 1 AS day_no
  FROM spans JOIN history_days ON activity_date BETWEEN first_day AND last_day
)
SELECT d.subject_id, d.activity_date,
       coalesce(sum(l.load) FILTER (l.activity_date = d.activity_date), 0)::BIGINT AS load,
       coalesce(sum(l.load) FILTER (l.activity_date > d.activity_date - 7), 0) / least(day_no, 7)
         AS acute_7d,
       coalesce(sum(l.load), 0) / least(day_no, 28) AS chronic_28d,
       CASE WHEN day_no >= 28 THEN acute_7d / nullif(chronic_28d, 0) END AS acwr
FROM days d
LEFT JOIN load_daily l
  ON l.subject_id = d.subject_id
 AND l.activity_date BETWEEN d.activity_date - 27 AND d.activity_date
GROUP BY d.subject_id, d.activity_date, day_no
