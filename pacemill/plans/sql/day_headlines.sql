-- What the daily job would show for each subject if their ingest had not failed.
-- uses: freshness_gate, audit_not_null, steps_daily, acwr_daily, strength_streak, quality_scan
SELECT subject_id,
       CASE WHEN NOT passed THEN 'stale'
            WHEN subject_id IN (SELECT subject_id FROM audit_not_null) THEN 'blocked'
            ELSE 'published' END AS verdict,
       steps, load, acwr, current_streak_weeks, quality_score
FROM freshness_gate
LEFT JOIN (FROM steps_daily WHERE activity_date = '2026-11-06') USING (subject_id)
LEFT JOIN (FROM acwr_daily WHERE activity_date = '2026-11-06') USING (subject_id)
JOIN strength_streak USING (subject_id)
JOIN (SELECT subject_id, 25 * sum(passed::INTEGER)::DOUBLE AS quality_score
      FROM quality_scan GROUP BY ALL) USING (subject_id)
