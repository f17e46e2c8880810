-- Every raw row of the three tables, with the fields that all kinds share.
WITH stacked AS (
  SELECT 'exercise' AS data_type, 'exercise' AS root, subject_id, raw, loaded_at FROM raw_exercise
  UNION ALL
  SELECT 'steps', 'steps', subject_id, raw, loaded_at FROM raw_steps
  UNION ALL
  SELECT 'active_zone_minutes', 'activeZoneMinutes', subject_id, raw, loaded_at
  FROM raw_zone_minutes
), parsed AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\s*\{') THEN try_cast(raw AS JSON) END AS doc
  FROM stacked
), texts AS (
  SELECT *,
         json_extract(doc, '$.' || root) AS body,
         doc ->> '$.name' AS point_name,
         doc ->> '$.dataSource.platform' AS platform,
         body ->> '$.interval.startTime' AS start_text,
         body ->> '$.interval.endTime' AS end_text,
         body ->> '$.updateTime' AS update_text,
         body -> '$.interval.civilStartTime.date' AS civil
  FROM parsed
), typed AS (
  SELECT *,
         [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                         || '(\.\d+)?(Z|[+-]\d\d:\d\d)')
               THEN try_cast(regexp_replace(t, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END
          FOR t IN [start_text, end_text, update_text]] AS instants,
         [CASE WHEN regexp_full_match(t, '\d+') THEN try_cast(t AS INTEGER) END
          FOR t IN [civil ->> 'year', civil ->> 'month', civil ->> 'day']] AS parts
  FROM texts
)
SELECT data_type, subject_id, raw, loaded_at, doc, body, point_name, platform, start_text,
       timezone('UTC', instants[1]) AS start_time,
       timezone('UTC', instants[2]) AS end_time,
       timezone('UTC', instants[3]) AS update_time,
       timezone('Asia/Tokyo', instants[1])::DATE AS activity_date,
       CASE WHEN parts[1] BETWEEN 1 AND 9999
            THEN try(make_date(parts[1], parts[2], parts[3])) END AS civil_date
FROM typed
