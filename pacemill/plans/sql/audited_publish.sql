-- uses: audit_not_null, mart_rows, daily_mart_versions
WITH repeated AS (
  SELECT subject_id FROM mart_rows WHERE mart NOT LIKE 'exercise%'
  GROUP BY mart, subject_id, activity_date
  HAVING count(*) > 1
), audited AS (
  SELECT subject_id,
         (SELECT count(*) FROM audit_not_null a WHERE a.subject_id = s.subject_id) AS null_rows,
         (SELECT count(*) FROM repeated r WHERE r.subject_id = s.subject_id) AS duplicate_keys,
         subject_id NOT IN (SELECT subject_id FROM mart_rows
                            WHERE mart = 'steps_daily' AND activity_date >= '2026-10-31')
           AS range_empty
  FROM subjects s
), judged AS (
  SELECT *, null_rows = 0 AND duplicate_keys = 0 AND NOT range_empty AS published FROM audited
)
SELECT j.*, count(mart) AS visible_days, coalesce(sum(amount), 0)::BIGINT AS visible_steps
FROM judged j
LEFT JOIN daily_mart_versions v
  ON v.subject_id = j.subject_id AND mart = 'steps_daily' AND is_old <> published
GROUP BY ALL
