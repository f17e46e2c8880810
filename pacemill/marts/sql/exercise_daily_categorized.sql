-- uses: dated_sessions
SELECT subject_id, activity_date, category, sum(duration_minutes)::BIGINT AS duration_minutes
FROM dated_sessions
GROUP BY ALL
