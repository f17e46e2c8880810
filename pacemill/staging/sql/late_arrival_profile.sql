-- uses: raw_points
WITH lags AS (
  SELECT data_type, (timezone('Asia/Tokyo', loaded_at)::DATE - activity_date)::INTEGER AS lag_days,
         count(*) AS raw_rows, count(DISTINCT subject_id) AS subject_count
  FROM raw_points
  WHERE start_time IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       sum(raw_rows) OVER (PARTITION BY data_type ORDER BY lag_days)
         / sum(raw_rows) OVER (PARTITION BY data_type) AS cumulative_share,
       lag_days > 3 AS beyond_lookback
FROM lags
