-- uses: picked_days, exercise_daily_categorized
SELECT pick_id, week_id, day_offset, category, subject_id, dow,
       coalesce(duration_minutes, 0) AS minutes
FROM (SELECT *, unnest(['walk', 'power_walk', 'strength', 'other']) AS category FROM picked_days)
LEFT JOIN exercise_daily_categorized USING (subject_id, activity_date, category)
