-- uses: row_fates, ingest_run_status
WITH stored AS (
  FROM row_fates WHERE deleted_in IS NULL
), headlines AS (
  WITH raw_exercise AS (FROM stored WHERE data_type = 'exercise'),
       raw_steps AS (FROM stored WHERE data_type = 'steps'),
       raw_zone_minutes AS (FROM stored WHERE data_type = 'active_zone_minutes')
  FROM ({{day_headlines}})
), last_runs AS (
  SELECT subject_id, last(status ORDER BY started_at, run_id) AS last_run
  FROM ingest_run_status JOIN ingest_runs USING (run_id, subject_id)
  GROUP BY ALL
), judged AS (
  SELECT *, if(last_run = 'failed', 'ingest_failed', verdict) AS status
  FROM headlines LEFT JOIN last_runs USING (subject_id)
)
SELECT subject_id, status,
       CASE WHEN status = 'published'
            THEN COLUMNS('^(steps|load|acwr|current_streak_weeks|quality_score)$') END
FROM judged
