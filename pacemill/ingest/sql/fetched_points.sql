-- uses: loaded_windows, page_chains
WITH unpacked AS (
  SELECT run_id, data_type, civil_day, page_no, subject_id, started_at, turn,
         generate_subscripts(elements, 1)::INTEGER AS point_no, unnest(elements) AS point
  FROM loaded_windows JOIN page_chains USING (run_id, data_type, civil_day)
), dated AS (
  SELECT *,
         json_extract(point, '$.' || replace(data_type, 'active_zone_minutes', 'activeZoneMinutes')
                             || '.interval.civilStartTime.date') AS civil
  FROM unpacked
), split AS (
  SELECT *, [CASE WHEN regexp_full_match(t, '\d+') THEN try_cast(t AS INTEGER) END
             FOR t IN [civil ->> 'year', civil ->> 'month', civil ->> 'day']] AS parts
  FROM dated
)
SELECT run_id, data_type, civil_day, page_no, point_no, subject_id, point ->> '$.name' AS name,
       CASE WHEN parts[1] BETWEEN 1 AND 9999
            THEN try(make_date(parts[1], parts[2], parts[3])) END AS civil_date,
       point::VARCHAR AS raw, started_at AS loaded_at, turn
FROM split
