-- uses: run_ranges
WITH days AS (
  SELECT *, start_day + unnest(range(end_day - start_day))::INTEGER AS civil_day
  FROM (SELECT *, unnest(kinds) AS data_type FROM run_ranges WHERE NOT rejected)
)
SELECT run_id, data_type, civil_day, subject_id,
       (row_number() OVER (PARTITION BY run_id
                           ORDER BY list_position(kinds, data_type), civil_day))::INTEGER
         AS window_no,
       start_date IS NULL AND civil_day <= end_day - 2 AS skippable
FROM days
