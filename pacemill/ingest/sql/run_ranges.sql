SELECT run_id, subject_id, started_at, start_date,
       coalesce(end_date, timezone('Asia/Tokyo', started_at)::DATE) AS end_day,
       coalesce(start_date, end_day - coalesce(lookback_days, 3)) AS start_day,
       [t FOR t IN ['exercise', 'steps', 'active_zone_minutes']
        IF coalesce(data_type, 'all') IN ('all', t)] AS kinds,
       len(kinds) = 0 OR coalesce(lookback_days, 3) < 1 AS rejected
FROM ingest_runs
