-- uses: picked_days, report_days, load_daily
SELECT pick_id, week_id, day_offset, subject_id, dow,
       coalesce(load_daily.load, 0) AS load, shown_acwr AS acwr
FROM picked_days
LEFT JOIN report_days USING (subject_id, activity_date)
LEFT JOIN load_daily USING (subject_id, activity_date)
