-- uses: winning_sessions
SELECT *,
       (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS duration_minutes,
       CASE WHEN active_duration_sec IS NOT NULL
            THEN active_zone_minutes / greatest(active_duration_sec / 60, 1) END AS intensity,
       CASE exercise_type
         WHEN 'STRENGTH_TRAINING' THEN 'strength'
         WHEN 'WALKING' THEN if(intensity >= 0.5, 'power_walk', 'walk')
         ELSE 'other'
       END AS category
FROM winning_sessions
WHERE activity_date BETWEEN '2026-04-01' AND '2026-11-06'
