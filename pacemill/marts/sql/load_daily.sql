-- uses: daily_point_totals
SELECT subject_id, activity_date, total AS load FROM daily_point_totals WHERE measure = 'load'
