-- uses: steps_daily
WITH goal_days AS (
  SELECT *, activity_date
            - (row_number() OVER (PARTITION BY subject_id ORDER BY activity_date))::INTEGER
            AS streak
  FROM steps_daily
  WHERE steps >= 10000
), streaks AS (
  SELECT subject_id, max(activity_date) AS activity_date, count(*) AS days
  FROM goal_days
  GROUP BY subject_id, streak
)
SELECT subject_id, count(activity_date) AS recorded_days,
       coalesce(sum(days), 0)::BIGINT AS goal_days,
       coalesce(arg_max(coalesce(days, 0), activity_date), 0) AS current_streak_days,
       coalesce(max(days), 0) AS best_streak_days
FROM subjects
LEFT JOIN steps_daily USING (subject_id)
LEFT JOIN streaks USING (subject_id, activity_date)
GROUP BY subject_id
