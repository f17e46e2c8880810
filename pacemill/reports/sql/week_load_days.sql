-- uses: latest_week_days, report_days, load_daily
SELECT subject_id, activity_date, coalesce(load_daily.load, 0) AS load, shown_acwr AS acwr,
       round(acute_7d + sign(acute_7d) * 1e-9, 1) AS acute_7d,
       round(chronic_28d + sign(chronic_28d) * 1e-9, 1) AS chronic_28d
FROM latest_week_days
LEFT JOIN report_days USING (subject_id, activity_date)
LEFT JOIN load_daily USING (subject_id, activity_date)
