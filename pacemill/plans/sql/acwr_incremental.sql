-- uses: acwr_daily
WITH earlier AS (
  WITH raw_exercise AS (FROM main.raw_exercise WHERE loaded_at < '2026-11-01 00:00:00+00'),
       raw_steps AS (FROM main.raw_steps WHERE loaded_at < '2026-11-01 00:00:00+00'),
       raw_zone_minutes AS (FROM main.raw_zone_minutes WHERE loaded_at < '2026-11-01 00:00:00+00')
  FROM ({{acwr_daily}})
)
SELECT acwr_daily.*, earlier.load IS NULL AS is_new, earlier.acwr AS old_acwr
FROM acwr_daily LEFT JOIN earlier USING (subject_id, activity_date)
