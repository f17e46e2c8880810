-- uses: acwr_daily
SELECT *,
       CASE WHEN acwr > 1.5 + 1e-9 THEN 'over'
            WHEN acwr > 1.3 + 1e-9 THEN 'elevated'
            WHEN acwr >= 0.8 - 1e-9 THEN 'optimal'
            WHEN acwr IS NOT NULL THEN 'under' END AS zone
FROM acwr_daily
