-- uses: daily_point_totals, dated_sessions
SELECT subject_id, activity_date FROM daily_point_totals
UNION
SELECT subject_id, activity_date FROM dated_sessions
