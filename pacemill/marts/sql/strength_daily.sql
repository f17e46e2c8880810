-- uses: dated_sessions
SELECT subject_id, activity_date, count(*) AS session_count,
       sum(duration_minutes)::BIGINT AS duration_minutes, sum(calories_kcal) AS calories_kcal,
       sum(active_zone_minutes)::BIGINT AS active_zone_minutes
FROM dated_sessions
WHERE category = 'strength'
GROUP BY ALL
