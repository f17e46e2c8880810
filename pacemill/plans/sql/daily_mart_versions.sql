-- uses: earlier_daily_mart_rows, daily_mart_rows
SELECT *, true AS is_old FROM earlier_daily_mart_rows
UNION ALL
SELECT *, false FROM daily_mart_rows
