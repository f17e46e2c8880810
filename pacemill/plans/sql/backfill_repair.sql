-- uses: raw_points, loaded_windows, fetched_points
WITH planned AS (
  WITH raw_exercise AS (FROM main.raw_exercise WHERE loaded_at < '2026-11-01 00:00:00+00'),
       raw_steps AS (FROM main.raw_steps WHERE loaded_at < '2026-11-01 00:00:00+00'),
       raw_zone_minutes AS (FROM main.raw_zone_minutes WHERE loaded_at < '2026-11-01 00:00:00+00')
  FROM ({{gap_windows}})
), answered AS (
  SELECT subject_id, data_type, civil_day, max(turn) AS turn
  FROM loaded_windows SEMI JOIN planned USING (subject_id, data_type, civil_day)
  GROUP BY ALL
), all_rows AS (
  SELECT subject_id, data_type, civil_date, raw, loaded_at, DATE '0001-01-01' AS fetched_for
  FROM raw_points WHERE loaded_at < '2026-11-01 00:00:00+00'
  UNION ALL
  SELECT subject_id, data_type, civil_date, raw, loaded_at, civil_day
  FROM fetched_points SEMI JOIN answered USING (turn)
), stored AS (
  FROM all_rows r ANTI JOIN answered a
    ON (a.subject_id, a.data_type) = (r.subject_id, r.data_type)
   AND a.civil_day = r.civil_date AND a.civil_day > r.fetched_for
), repaired AS (
  WITH raw_exercise AS (FROM stored WHERE data_type = 'exercise'),
       raw_steps AS (FROM stored WHERE data_type = 'steps'),
       raw_zone_minutes AS (FROM stored WHERE data_type = 'active_zone_minutes')
  FROM ({{day_figures}})
)
SELECT subject_id, activity_date, planned.status AS old_status,
       coalesce(repaired.status, 'steps_missing') AS new_status,
       count(*) AS planned_windows, count(turn) AS loaded_windows, steps, load
FROM planned
LEFT JOIN answered USING (subject_id, data_type, civil_day)
LEFT JOIN repaired USING (subject_id, activity_date)
GROUP BY ALL
