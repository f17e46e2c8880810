-- Each outside scan job once, with its result if it measured anything.
SELECT job_id, subject_id, started_at,
       CASE WHEN (doc ->> 'state') = 'SUCCEEDED'
             AND json_type(doc, '$.dataQualityResult') = 'OBJECT'
            THEN doc -> 'dataQualityResult' END AS result,
       CASE WHEN result IS NULL THEN 'error'
            WHEN (result ->> 'passed') = 'true' THEN 'pass'
            ELSE 'fail' END AS status,
       coalesce(json_extract(result, '$.rules[*]'), []) AS rules
FROM (SELECT DISTINCT *, try_cast(response AS JSON) AS doc FROM scan_jobs)
