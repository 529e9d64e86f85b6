-- Stored UTC times and the shop's wall-clock time, seven hours later.
SELECT 'offline_sales' AS "table", id, sale_date AS utc, sale_date + INTERVAL 7 HOUR AS "local" FROM offline_sales
UNION ALL
SELECT 'online_sales', id, sale_date, sale_date + INTERVAL 7 HOUR FROM online_sales
UNION ALL
SELECT 'cash_records', id, created_at, created_at + INTERVAL 7 HOUR FROM cash_records
