-- Cash totals per type from 2025-01-01 to 2025-06-30.
SELECT type, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*) AS entries
FROM cash_records WHERE record_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY type
