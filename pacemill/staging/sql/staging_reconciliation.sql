-- uses: raw_points, winning_points, winning_sessions
WITH landed AS (
  SELECT data_type, subject_id, count(*) AS raw_rows,
         count(*) FILTER (data_type = 'steps'
                          AND (platform IS DISTINCT FROM 'FITBIT' OR start_text IS NULL))
           AS filtered_rows
  FROM raw_points
  GROUP BY ALL
), staged AS (
  SELECT data_type, subject_id, activity_date, true AS kept FROM winning_points
  UNION ALL
  SELECT data_type, subject_id, activity_date, true FROM winning_sessions
)
SELECT data_type, subject_id, raw_rows, filtered_rows,
       raw_rows - filtered_rows - count(kept) AS duplicate_rows,
       count(kept) FILTER (activity_date IS NULL) AS undated_rows,
       count(*) FILTER (activity_date NOT BETWEEN '2026-04-01' AND '2026-11-06')
         AS out_of_range_rows,
       count(*) FILTER (activity_date BETWEEN '2026-04-01' AND '2026-11-06') AS counted_rows
FROM landed LEFT JOIN staged USING (data_type, subject_id)
GROUP BY data_type, subject_id, raw_rows, filtered_rows
