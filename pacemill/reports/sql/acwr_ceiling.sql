-- uses: acwr_trend
SELECT subject_id, max(acwr) AS peak_acwr, greatest(1.7, peak_acwr * 1.1) AS y_max
FROM subjects LEFT JOIN acwr_trend USING (subject_id)
GROUP BY subject_id
