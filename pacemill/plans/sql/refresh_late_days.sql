-- uses: daily_mart_versions
SELECT mart, subject_id, activity_date, label,
       CASE WHEN bool_and(is_old) THEN 'deleted'
            WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS change_type,
       max(amount) FILTER (is_old) AS old_amount,
       max(amount) FILTER (NOT is_old) AS new_amount
FROM daily_mart_versions
GROUP BY ALL
HAVING change_type <> 'updated' OR old_amount IS DISTINCT FROM new_amount
