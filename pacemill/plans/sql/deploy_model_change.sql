-- uses: strength_weekly, strength_streak
WITH weeks AS (
  SELECT *,
         (week_start - coalesce(max(week_start) FILTER (sessions < 2) OVER so_far,
                                min(week_start) OVER so_far - 7)) // 7 AS new_streak
  FROM strength_weekly
  WINDOW so_far AS (PARTITION BY subject_id ORDER BY week_start)
)
SELECT subject_id, count(*) FILTER (sessions = 2) AS changed_weeks,
       current_streak_weeks AS old_current_weeks, best_streak_weeks AS old_best_weeks,
       coalesce(arg_max(new_streak, week_start), 0) AS new_current_weeks,
       coalesce(max(new_streak), 0) AS new_best_weeks
FROM strength_streak LEFT JOIN weeks USING (subject_id)
GROUP BY ALL
