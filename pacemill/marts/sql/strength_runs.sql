-- uses: strength_weekly
WITH weeks AS (
  SELECT *,
         count(*) FILTER (NOT meets_target) OVER (PARTITION BY subject_id ORDER BY week_start)
           AS misses,
         max(week_start) OVER (PARTITION BY subject_id) AS final_week
  FROM strength_weekly
)
SELECT subject_id, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) AS run_weeks, sum(sessions)::BIGINT AS sessions,
       bool_or(week_start = final_week) AS is_current
FROM weeks
WHERE meets_target
GROUP BY subject_id, misses
