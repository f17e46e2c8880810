-- uses: dated_sessions
SELECT subject_id, activity_date, activity_name,
       sum(duration_minutes)::BIGINT AS duration_minutes,
       sum(distance_km) AS distance_km, sum(calories_kcal) AS calories_kcal
FROM dated_sessions
GROUP BY ALL
