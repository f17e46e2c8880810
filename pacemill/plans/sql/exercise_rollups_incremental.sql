-- uses: daily_mart_versions
SELECT grain, subject_id, date_trunc(grain, activity_date)::DATE AS period_start,
       label AS activity_name,
       CASE WHEN bool_and(is_old) THEN 'deleted'
            WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS change_type,
       (sum(amount) FILTER (is_old))::BIGINT AS old_minutes,
       (sum(amount) FILTER (NOT is_old))::BIGINT AS new_minutes
FROM (SELECT *, unnest(['week', 'month']) AS grain
      FROM daily_mart_versions
      WHERE mart = 'exercise_daily')
GROUP BY ALL
HAVING change_type <> 'updated' OR old_minutes IS DISTINCT FROM new_minutes
