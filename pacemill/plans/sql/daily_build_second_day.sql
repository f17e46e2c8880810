-- uses: row_fates, loaded_windows, ingest_run_status
WITH midnight AS (
  SELECT TIMESTAMPTZ '2026-11-06 15:00:00+00'
), second_windows AS (
  FROM loaded_windows WHERE started_at >= (FROM midnight)
), stored_first AS (
  FROM row_fates
  WHERE loaded_at < (FROM midnight)
    AND (deleted_in IS NULL OR deleted_in IN (SELECT turn FROM second_windows))
), stored_second AS (
  FROM row_fates r
  WHERE deleted_in IS NULL
     OR run_id IS NULL AND loaded_at >= (FROM midnight) AND NOT EXISTS (
          FROM second_windows w
          WHERE w.subject_id = r.subject_id AND w.data_type = r.data_type
            AND w.civil_day = r.civil_date)
), first_day AS (
  WITH raw_exercise AS (FROM stored_first WHERE data_type = 'exercise'),
       raw_steps AS (FROM stored_first WHERE data_type = 'steps'),
       raw_zone_minutes AS (FROM stored_first WHERE data_type = 'active_zone_minutes')
  FROM ({{daily_export, a day earlier}})
), second_day AS (
  WITH raw_exercise AS (FROM stored_second WHERE data_type = 'exercise'),
       raw_steps AS (FROM stored_second WHERE data_type = 'steps'),
       raw_zone_minutes AS (FROM stored_second WHERE data_type = 'active_zone_minutes')
  FROM ({{daily_export}})
), last_runs AS (
  SELECT subject_id, last(status ORDER BY started_at, run_id) AS second_run,
         last(status ORDER BY started_at, run_id) FILTER (started_at < (FROM midnight)) AS first_run
  FROM ingest_run_status JOIN ingest_runs USING (run_id, subject_id)
  GROUP BY subject_id
), statuses AS (
  SELECT subject_id, quality_score,
         if(first_run = 'failed', 'ingest_failed', one.verdict) AS first_status,
         if(second_run = 'failed', 'ingest_failed', two.verdict) AS second_status
  FROM (SELECT DISTINCT subject_id, verdict FROM first_day) one
  JOIN (SELECT DISTINCT subject_id, verdict, quality_score FROM second_day) two USING (subject_id)
  LEFT JOIN last_runs USING (subject_id)
), exported AS (
  FROM second_day SEMI JOIN (FROM statuses WHERE second_status = 'published') USING (subject_id)
  UNION ALL
  FROM first_day
  SEMI JOIN (FROM statuses WHERE first_status = 'published' AND second_status <> 'published')
    USING (subject_id)
)
SELECT subject_id, activity_date, first_status, second_status, steps, exercise_minutes, load, acwr,
       current_streak_weeks,
       CASE WHEN second_status = 'published' THEN statuses.quality_score END AS quality_score
FROM statuses LEFT JOIN exported USING (subject_id)
