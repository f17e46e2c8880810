-- uses: stage_steps
WITH placed AS (
  SELECT subject_id, steps,
         coalesce(zones.name, 'Asia/Tokyo') AS zone_used,
         timezone(zone_used, timezone('UTC', start_time))::DATE AS activity_date
  FROM stage_steps
  LEFT JOIN subjects USING (subject_id)
  LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
)
SELECT subject_id, activity_date, zone_used, sum(steps)::BIGINT AS steps
FROM placed
WHERE activity_date BETWEEN '2026-04-01' AND '2026-11-06'
GROUP BY ALL
