-- The freshness status, steps and load of each day that has raw rows.
-- uses: day_signals, steps_daily, load_daily
SELECT subject_id, activity_date, status, steps, load
FROM day_signals
LEFT JOIN steps_daily USING (subject_id, activity_date)
LEFT JOIN load_daily USING (subject_id, activity_date)
