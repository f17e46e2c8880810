-- uses: dated_sessions
SELECT subject_id, date_trunc('month', activity_date)::DATE AS month_start, activity_name,
       sum(duration_minutes)::BIGINT AS duration_minutes
FROM dated_sessions
GROUP BY ALL
