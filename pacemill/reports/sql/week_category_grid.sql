-- uses: latest_week_days, exercise_daily_categorized
SELECT subject_id, activity_date, category, coalesce(duration_minutes, 0) AS duration_minutes
FROM (SELECT *, unnest(['walk', 'power_walk', 'strength', 'other']) AS category
      FROM latest_week_days)
LEFT JOIN exercise_daily_categorized USING (subject_id, activity_date, category)
