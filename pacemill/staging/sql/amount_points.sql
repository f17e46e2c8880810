-- Step and zone rows with their amounts.
-- uses: raw_points
SELECT *,
       CASE WHEN data_type <> 'steps' THEN body ->> 'heartRateZone' END AS heart_rate_zone,
       if(data_type = 'steps', body ->> 'count', body ->> 'activeZoneMinutes') AS amount_text,
       CASE WHEN regexp_full_match(amount_text, '-?\d+')
            THEN try_cast(amount_text AS BIGINT) END AS amount
FROM raw_points
WHERE data_type <> 'exercise'
