-- uses: day_signals
SELECT subject_id, DATE '2026-11-06' AS expected_date,
       coalesce(COLUMNS('^(step_rows|exercise_azm|azm_rows)$'), 0),
       coalesce(day.status, 'steps_missing') AS status,
       coalesce(day.status IN ('ok', 'zero_load'), false) AS passed
FROM subjects
LEFT JOIN (FROM day_signals WHERE activity_date = '2026-11-06') day USING (subject_id)
