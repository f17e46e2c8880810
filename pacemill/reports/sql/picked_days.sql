WITH weeks AS (
  SELECT pick_id, subject_id, 'A' AS week_id, coalesce(base_week, '2026-11-01') AS week_start
  FROM week_picks
  UNION ALL
  SELECT pick_id, subject_id, 'B', coalesce(compare_week, '2026-10-25') FROM week_picks
)
SELECT *, week_start + day_offset AS activity_date,
       ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_offset + 1] AS dow
FROM (SELECT *, unnest(range(7))::INTEGER AS day_offset FROM weeks)
