-- uses: earlier_daily_mart_rows, daily_mart_rows
FROM earlier_daily_mart_rows WHERE activity_date < '2026-10-25'
UNION ALL
FROM daily_mart_rows WHERE activity_date >= '2026-10-25'
