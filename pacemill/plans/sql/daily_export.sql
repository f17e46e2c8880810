-- What the daily job would export for each subject, with its verdict if their ingest did not fail.
-- uses: day_headlines, daily_overview
FROM (SELECT subject_id, verdict, current_streak_weeks, quality_score FROM day_headlines)
LEFT JOIN daily_overview USING (subject_id)
