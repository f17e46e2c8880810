-- uses: strength_daily
SELECT subject_id, activity_date, duration_minutes, session_count
FROM strength_daily
WHERE activity_date >= '2026-08-09'
