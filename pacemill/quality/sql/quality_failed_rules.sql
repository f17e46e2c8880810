-- uses: scan_results
WITH entries AS (
  SELECT job_id, generate_subscripts(rules, 1)::INTEGER AS rule_no, subject_id, unnest(rules) AS r
  FROM scan_results
  WHERE status = 'fail'
), typed AS (
  SELECT *, try_cast(r ->> 'passRatio' AS DOUBLE) AS ratio,
         [CASE WHEN regexp_full_match(t, '-?\d+') THEN try_cast(t AS BIGINT) END
          FOR t IN [r ->> 'passedCount', r ->> 'evaluatedCount']] AS counts
  FROM entries
  WHERE (r ->> 'passed') IS DISTINCT FROM 'true'
)
SELECT job_id, rule_no, subject_id,
       coalesce(r ->> '$.rule.dimension', '?') AS dimension,
       coalesce(r ->> '$.rule.column', '(table)') AS column_name,
       coalesce(r ->> '$.rule.description', '') AS description,
       if(isfinite(ratio), ratio, 0) AS pass_ratio,
       coalesce(counts[1], 0) AS passed_count,
       coalesce(counts[2], 0) AS evaluated_count
FROM typed
