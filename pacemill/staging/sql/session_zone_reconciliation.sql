-- uses: dated_sessions, stage_zone_minutes
SELECT s.subject_id, s.point_name,
       s.active_zone_minutes AS reported_azm,
       count(z.start_time) AS zone_points,
       coalesce(sum(z.value), 0)::BIGINT AS measured_azm,
       reported_azm - measured_azm AS gap_azm,
       coalesce(reported_azm > 0 AND zone_points = 0, false) AS points_missing
FROM dated_sessions s
LEFT JOIN stage_zone_minutes z
  ON z.subject_id = s.subject_id AND z.start_time >= s.start_time AND z.start_time < s.end_time
GROUP BY s.subject_id, s.point_name, s.active_zone_minutes
