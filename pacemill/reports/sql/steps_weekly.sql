-- uses: steps_daily
SELECT subject_id, date_trunc('week', activity_date)::DATE AS week_start,
       avg(steps) AS avg_steps, sum(steps)::BIGINT AS total_steps
FROM steps_daily
GROUP BY ALL
