-- uses: mart_rows
SELECT mart, subject_id, count(*) AS row_count, min(activity_date) AS first_date,
       max(activity_date) AS last_date, sum(amount)::BIGINT AS total
FROM mart_rows
GROUP BY ALL
