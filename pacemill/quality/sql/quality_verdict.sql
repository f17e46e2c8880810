-- uses: scan_results
SELECT job_id, subject_id, status,
       CASE WHEN isfinite(try_cast(result ->> 'score' AS DOUBLE))
            THEN try_cast(result ->> 'score' AS DOUBLE) END AS score,
       len([r FOR r IN rules IF (r ->> 'passed') IS DISTINCT FROM 'true']) AS failed_rules
FROM scan_results
