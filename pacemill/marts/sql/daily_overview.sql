-- uses: acwr_daily, steps_daily, exercise_daily
SELECT subject_id, activity_date, steps, sum(duration_minutes)::BIGINT AS exercise_minutes,
       load, acwr
FROM acwr_daily
LEFT JOIN steps_daily USING (subject_id, activity_date)
LEFT JOIN exercise_daily USING (subject_id, activity_date)
GROUP BY ALL
