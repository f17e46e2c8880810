-- uses: daily_point_totals
SELECT subject_id, activity_date, total AS steps FROM daily_point_totals WHERE measure = 'steps'
