-- uses: observed_days
SELECT subject_id,
       lag(activity_date) OVER (PARTITION BY subject_id ORDER BY activity_date) + 1 AS gap_start,
       activity_date - 1 AS gap_end,
       activity_date - gap_start AS gap_days
FROM observed_days
QUALIFY gap_days > 0
