-- uses: strength_streak, strength_daily
SELECT subject_id, current_streak_weeks, best_streak_weeks,
       coalesce(sum(session_count), 0)::BIGINT AS sessions_30d,
       coalesce(sum(duration_minutes), 0)::BIGINT AS minutes_30d,
       coalesce(sum(calories_kcal), 0) AS calories_30d
FROM strength_streak
LEFT JOIN (FROM strength_daily WHERE activity_date >= '2026-10-08') USING (subject_id)
GROUP BY ALL
