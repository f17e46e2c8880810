-- uses: stage_exercise, steps_daily
WITH cells AS (
  SELECT 'stage_exercise' AS model,
         unnest(['exercise_type', 'activity_name', 'source_app', 'active_zone_minutes'])
           AS column_name,
         unnest([exercise_type, activity_name, source_app, active_zone_minutes::VARCHAR])
           AS value_text
  FROM stage_exercise
  UNION ALL
  SELECT 'steps_daily', unnest(['activity_date', 'steps']),
         unnest([activity_date::VARCHAR, steps::VARCHAR])
  FROM steps_daily
), counts AS (
  SELECT *, count(*) AS occurrences FROM cells WHERE value_text IS NOT NULL GROUP BY ALL
)
SELECT model, column_name,
       (row_number() OVER (PARTITION BY model, column_name
                           ORDER BY occurrences DESC, value_text))::INTEGER AS value_rank,
       value_text, occurrences,
       occurrences / sum(occurrences) OVER (PARTITION BY model, column_name) AS share
FROM counts
QUALIFY value_rank <= 10
