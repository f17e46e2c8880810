-- uses: acwr_zones
SELECT * FROM acwr_zones WHERE activity_date >= '2026-08-09'
