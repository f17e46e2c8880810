-- uses: steps_daily, load_daily, exercise_daily
WITH days AS (
  SELECT subject_id, load, steps >= 10000 AS is_goal,
         EXISTS (FROM exercise_daily e
                 WHERE e.subject_id = s.subject_id AND e.activity_date = s.activity_date) AS trained
  FROM steps_daily s LEFT JOIN load_daily USING (subject_id, activity_date)
  WHERE activity_date BETWEEN '2026-10-01' AND '2026-10-31'
)
SELECT subject_id, count(*) AS recorded_days, count(*) FILTER (is_goal) AS goal_days,
       coalesce(sum(load) FILTER (is_goal), 0)::BIGINT AS goal_day_load,
       count(*) FILTER (is_goal AND NOT trained) AS goal_days_without_exercise
FROM days
GROUP BY ALL
