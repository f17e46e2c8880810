-- uses: stage_exercise, acwr_zones, strength_streak
WITH judged AS (
  SELECT subject_id, 'known_type' AS rule_name,
         exercise_type IN ('STRENGTH_TRAINING', 'WALKING', 'RUNNING', 'BIKING', 'SWIMMING',
                           'YOGA', 'HIKING') AS ok
  FROM stage_exercise
  UNION ALL
  SELECT subject_id, 'end_after_start', end_time > start_time FROM stage_exercise
  UNION ALL
  SELECT subject_id, 'ratio_present', acwr IS NOT NULL FROM acwr_zones
  UNION ALL
  SELECT subject_id, 'ratio_healthy', zone = 'optimal' FROM acwr_zones WHERE acwr IS NOT NULL
  UNION ALL
  SELECT subject_id, 'streak_order', current_streak_weeks <= best_streak_weeks FROM strength_streak
)
SELECT subject_id, rule_name,
       count(judged.rule_name) AS evaluated_rows, count(*) FILTER (ok) AS passed_rows,
       passed_rows / nullif(evaluated_rows, 0) AS pass_ratio,
       passed_rows = evaluated_rows AS passed
FROM (SELECT subject_id, unnest(['known_type', 'end_after_start', 'ratio_present',
                                 'ratio_healthy', 'streak_order']) AS rule_name
      FROM subjects)
LEFT JOIN judged USING (subject_id, rule_name)
GROUP BY subject_id, rule_name
