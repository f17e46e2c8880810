-- uses: quality_scan, steps_daily
WITH results AS (
  SELECT subject_id, dimension, passed AS ok FROM quality_scan
  UNION ALL
  SELECT subject_id, 'VALIDITY', count(activity_date) = count(*) FILTER (steps <= 10000)
  FROM subjects LEFT JOIN steps_daily USING (subject_id)
  GROUP BY subject_id
)
SELECT subject_id, dimension, count(*) AS rule_count, count(*) FILTER (ok) AS passed_rules,
       100 * passed_rules / rule_count AS score, bool_and(ok) AS passed
FROM (SELECT subject_id, unnest([dimension, 'ALL']) AS dimension, ok FROM results)
GROUP BY subject_id, dimension
