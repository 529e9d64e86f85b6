-- Stored wall-clock times and their UTC equivalents, seven hours earlier.
SELECT 'offline_sales' AS "table", id, sale_date AS "local", sale_date - INTERVAL 7 HOUR AS utc FROM offline_sales
UNION ALL
SELECT 'online_sales', id, sale_date, sale_date - INTERVAL 7 HOUR FROM online_sales
UNION ALL
SELECT 'cash_records', id, created_at, created_at - INTERVAL 7 HOUR FROM cash_records
