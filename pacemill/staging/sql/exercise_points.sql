-- Every version of every session, typed.
-- uses: raw_points
WITH texts AS (
  SELECT *,
         [body ->> '$.metricsSummary.caloriesKcal',
          body ->> '$.metricsSummary.distanceMillimeters',
          replace(body ->> 'activeDuration', 's', '')] AS number_texts,
         [body ->> '$.metricsSummary.steps',
          body ->> '$.metricsSummary.activeZoneMinutes'] AS integer_texts
  FROM raw_points
  WHERE data_type = 'exercise'
), typed AS (
  SELECT *,
         [CASE WHEN regexp_full_match(t, '-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
          FOR t IN number_texts] AS numbers,
         [CASE WHEN regexp_full_match(t, '-?\d+') THEN try_cast(t AS BIGINT) END
          FOR t IN integer_texts] AS integers
  FROM texts
)
SELECT *,
       body ->> 'exerciseType' AS exercise_type,
       body ->> 'displayName' AS activity_name,
       numbers[3] AS active_duration_sec,
       numbers[1] AS calories_kcal,
       numbers[2] AS distance_mm,
       numbers[2] / 1000000 AS distance_km,
       integers[1] AS steps,
       integers[2] AS active_zone_minutes,
       body ->> 'notes' AS notes,
       doc ->> '$.dataSource.application.packageName' AS source_app
FROM typed
