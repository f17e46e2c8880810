-- uses: dated_sessions, exercise_daily_categorized
WITH changed AS (
  SELECT subject_id, activity_date,
         if(category = 'walk' AND intensity >= 0.4 - 1e-9, 'power_walk', category) AS category,
         sum(duration_minutes)::BIGINT AS duration_minutes
  FROM dated_sessions
  GROUP BY 1, 2, 3
)
SELECT subject_id, activity_date, category,
       CASE WHEN r.category IS NULL THEN 'left_only'
            WHEN l.category IS NULL THEN 'right_only'
            WHEN l.duration_minutes IS DISTINCT FROM r.duration_minutes THEN 'changed'
            ELSE 'equal' END AS status,
       l.duration_minutes AS left_minutes, r.duration_minutes AS right_minutes
FROM exercise_daily_categorized l FULL JOIN changed r USING (subject_id, activity_date, category)
