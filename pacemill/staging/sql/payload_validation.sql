-- uses: amount_points, exercise_points
WITH checked AS (
  SELECT data_type, subject_id, doc, start_time, end_time, civil_date,
         amount IS NULL OR amount < 0 AS bad_amount,
         if(data_type = 'steps', platform, heart_rate_zone) IS NULL AS missing_key
  FROM amount_points
  UNION ALL
  SELECT data_type, subject_id, doc, start_time, end_time, civil_date,
         list_count(number_texts[1:2] || integer_texts)
           > list_count([calories_kcal, distance_mm, steps, active_zone_minutes])
         OR least(calories_kcal, distance_mm, steps, active_zone_minutes) < 0,
         point_name IS NULL
  FROM exercise_points
), listed AS (
  SELECT data_type, subject_id,
         if(doc IS NULL, ['invalid_json'],
            [p FOR p IN [if(start_time IS NULL, 'bad_start', NULL),
                         if(end_time IS NULL, 'bad_end', NULL),
                         if(end_time <= start_time, 'end_not_after_start', NULL),
                         if(civil_date IS NULL, 'bad_civil_date', NULL),
                         if(bad_amount, 'bad_amount', NULL),
                         if(missing_key, 'missing_key', NULL)] IF p IS NOT NULL]) AS problems
  FROM checked
)
SELECT data_type, subject_id, problem, count(*) AS raw_rows
FROM (SELECT *, unnest(if(len(problems) = 0, ['none'], problems)) AS problem FROM listed)
GROUP BY ALL
