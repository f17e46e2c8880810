-- uses: amount_points, stage_steps
WITH foreign_points AS (
  SELECT DISTINCT ON (subject_id, platform, start_text) *
  FROM amount_points
  WHERE data_type = 'steps' AND platform <> 'FITBIT' AND start_time IS NOT NULL
  ORDER BY raw
), judged AS (
  SELECT subject_id, platform, amount,
         EXISTS (FROM stage_steps s
                 WHERE s.subject_id = p.subject_id
                   AND abs(epoch_us(s.start_time) - epoch_us(p.start_time)) <= 1000000) AS mirrored
  FROM foreign_points p
)
SELECT subject_id, platform, count(*) AS points,
       count(*) FILTER (mirrored) AS mirrored_points,
       coalesce(sum(amount) FILTER (mirrored), 0)::BIGINT AS mirrored_steps,
       coalesce(sum(amount) FILTER (NOT mirrored), 0)::BIGINT AS unmatched_steps
FROM judged
GROUP BY ALL
