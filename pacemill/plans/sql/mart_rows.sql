-- uses: daily_mart_rows, exercise_weekly, exercise_monthly, strength_weekly, acwr_daily
-- uses: strength_streak
FROM daily_mart_rows
UNION ALL
SELECT 'exercise_weekly', * FROM exercise_weekly
UNION ALL
SELECT 'exercise_monthly', * FROM exercise_monthly
UNION ALL
SELECT 'strength_weekly', subject_id, week_start, NULL, duration_minutes FROM strength_weekly
UNION ALL
SELECT 'acwr_daily', subject_id, activity_date, NULL, load FROM acwr_daily
UNION ALL
SELECT 'strength_streak', subject_id, NULL, NULL, best_streak_weeks FROM strength_streak
