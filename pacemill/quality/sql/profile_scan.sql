-- uses: steps_daily, exercise_daily, acwr_daily
WITH cells AS (
  SELECT 'steps_daily' AS mart, unnest(['activity_date', 'steps']) AS column_name,
         unnest([activity_date::VARCHAR, steps::VARCHAR]) AS text
  FROM steps_daily
  UNION ALL
  SELECT 'exercise_daily',
         unnest(['activity_date', 'activity_name', 'duration_minutes', 'distance_km',
                 'calories_kcal']),
         unnest([activity_date::VARCHAR, activity_name, duration_minutes::VARCHAR,
                 distance_km::VARCHAR, calories_kcal::VARCHAR])
  FROM exercise_daily
  UNION ALL
  SELECT 'acwr_daily', unnest(['activity_date', 'load', 'acute_7d', 'chronic_28d', 'acwr']),
         unnest([activity_date::VARCHAR, load::VARCHAR, acute_7d::VARCHAR, chronic_28d::VARCHAR,
                 acwr::VARCHAR])
  FROM acwr_daily
), per_column AS (
  SELECT mart, column_name, count(*) AS size, count(text) AS filled,
         count(DISTINCT text) AS different,
         list_sort(list(try_cast(text AS DOUBLE))
                     FILTER (text IS NOT NULL AND column_name NOT LIKE 'activity%')) AS numbers
  FROM cells
  GROUP BY ALL
), declared AS (
  SELECT 'steps_daily' AS mart, unnest(['activity_date', 'steps']) AS column_name
  UNION ALL
  SELECT 'exercise_daily',
         unnest(['activity_date', 'activity_name', 'duration_minutes', 'distance_km',
                 'calories_kcal'])
  UNION ALL
  SELECT 'acwr_daily', unnest(['activity_date', 'load', 'acute_7d', 'chronic_28d', 'acwr'])
)
SELECT mart, column_name, coalesce(size, 0) AS row_count, (size - filled) / size AS null_ratio,
       CASE WHEN column_name IN ('activity_date', 'activity_name', 'steps', 'duration_minutes',
                                 'load') THEN different / size END AS distinct_ratio,
       numbers[1] AS min_value, numbers[-1] AS max_value, list_avg(numbers) AS mean_value,
       numbers[ceil(0.25 * filled)::BIGINT] AS p25,
       numbers[ceil(0.50 * filled)::BIGINT] AS p50,
       numbers[ceil(0.75 * filled)::BIGINT] AS p75
FROM declared LEFT JOIN per_column USING (mart, column_name)
