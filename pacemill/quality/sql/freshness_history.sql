-- uses: day_signals, history_days
WITH days AS (
  SELECT subject_id, activity_date, coalesce(status, 'steps_missing') AS status
  FROM subjects
  JOIN history_days ON activity_date >= timezone('Asia/Tokyo', enrolled_at)::DATE
  LEFT JOIN day_signals USING (subject_id, activity_date)
), failing AS (
  SELECT *, activity_date
            - (row_number() OVER (PARTITION BY subject_id, status ORDER BY activity_date))::INTEGER
            AS stretch
  FROM days
  WHERE status LIKE '%missing'
)
SELECT subject_id, min(activity_date) AS start_date, max(activity_date) + 1 AS end_date, status,
       count(*) AS missing_days
FROM failing
GROUP BY subject_id, status, stretch
