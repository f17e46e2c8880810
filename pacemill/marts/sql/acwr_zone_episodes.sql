-- uses: acwr_zones
WITH days AS (
  SELECT *, activity_date
            - (row_number() OVER (PARTITION BY subject_id, zone ORDER BY activity_date))::INTEGER
            AS episode
  FROM acwr_zones
  WHERE zone IS NOT NULL
)
SELECT subject_id, min(activity_date) AS first_day, max(activity_date) AS last_day, zone,
       count(*) AS episode_days, max(acwr) AS peak_acwr, sum(load)::BIGINT AS total_load
FROM days
GROUP BY subject_id, zone, episode
