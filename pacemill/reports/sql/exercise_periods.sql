-- uses: exercise_weekly, exercise_monthly
SELECT subject_id, 'week' AS grain, week_start AS period_start, activity_name, duration_minutes
FROM exercise_weekly
UNION ALL
SELECT subject_id, 'month', month_start, activity_name, duration_minutes FROM exercise_monthly
