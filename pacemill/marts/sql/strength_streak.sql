-- uses: strength_runs
SELECT subject_id,
       coalesce(max(run_weeks) FILTER (is_current), 0) AS current_streak_weeks,
       coalesce(max(run_weeks), 0) AS best_streak_weeks
FROM subjects LEFT JOIN strength_runs USING (subject_id)
GROUP BY ALL
