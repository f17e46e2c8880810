-- The daily marts as they stood before November's rows landed.
WITH raw_exercise AS (FROM main.raw_exercise WHERE loaded_at < '2026-11-01 00:00:00+00'),
     raw_steps AS (FROM main.raw_steps WHERE loaded_at < '2026-11-01 00:00:00+00'),
     raw_zone_minutes AS (FROM main.raw_zone_minutes WHERE loaded_at < '2026-11-01 00:00:00+00')
FROM ({{daily_mart_rows}})
