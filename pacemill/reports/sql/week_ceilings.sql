-- uses: compare_load_by_weekday
SELECT pick_id, subject_id, chart AS week_id, max(acwr) AS peak_acwr,
       greatest(max(acwr) * 1.1, 1.7) AS y_max
FROM (SELECT *, unnest([week_id, 'both']) AS chart FROM compare_load_by_weekday)
GROUP BY pick_id, subject_id, chart
