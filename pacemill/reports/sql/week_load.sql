-- uses: report_weeks, report_days
SELECT w.subject_id, week_start,
       coalesce(sum(load), 0)::BIGINT AS total_load,
       round(avg(acwr) + sign(avg(acwr)) * 1e-9, 2) AS avg_acwr,
       arg_max(shown_acwr, activity_date) FILTER (acwr IS NOT NULL) AS latest_acwr
FROM report_weeks w
LEFT JOIN report_days d
  ON d.subject_id = w.subject_id AND activity_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
