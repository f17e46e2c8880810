-- uses: raw_points
SELECT data_type, subject_id, (civil_date - activity_date)::INTEGER AS drift_days,
       count(*) AS raw_rows
FROM raw_points
GROUP BY ALL
