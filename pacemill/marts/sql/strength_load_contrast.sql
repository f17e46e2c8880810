-- uses: strength_weekly, strength_daily, acwr_daily
WITH days AS (
  SELECT * FROM acwr_daily LEFT JOIN strength_daily USING (subject_id, activity_date)
)
SELECT w.subject_id, week_start, sessions, w.duration_minutes AS strength_minutes,
       coalesce(sum(active_zone_minutes), 0)::BIGINT AS strength_azm,
       coalesce(sum(load), 0)::BIGINT AS total_load,
       strength_azm / nullif(strength_minutes, 0) AS azm_per_minute,
       strength_azm / nullif(total_load, 0) AS strength_share,
       arg_max(acwr, activity_date) FILTER (acwr IS NOT NULL) AS latest_acwr
FROM strength_weekly w
LEFT JOIN days d
  ON d.subject_id = w.subject_id AND activity_date BETWEEN week_start AND week_start + 6
GROUP BY w.subject_id, week_start, sessions, w.duration_minutes
