-- Each day that fails the freshness gate, with the windows that can hold it.
-- uses: freshness_history
WITH gaps AS (
  SELECT subject_id, status, coalesce(zones.name, 'Asia/Tokyo') AS home,
         start_date + unnest(range(missing_days))::INTEGER AS activity_date
  FROM freshness_history
  JOIN subjects USING (subject_id)
  LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
)
SELECT DISTINCT subject_id, activity_date, status, data_type,
       timezone(home, timezone('Asia/Tokyo', activity_date + clock))::DATE AS civil_day
FROM gaps,
     unnest([TIME '00:00:00', TIME '23:59:59']) AS ends(clock),
     unnest(['exercise', 'steps', 'active_zone_minutes']) AS types(data_type)
