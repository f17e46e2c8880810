-- uses: report_weeks, report_days
SELECT w.*, coalesce(sum(COLUMNS('_min$')), 0)::BIGINT
FROM report_weeks w
LEFT JOIN report_days d
  ON d.subject_id = w.subject_id AND activity_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
