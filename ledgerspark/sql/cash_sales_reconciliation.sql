-- Sales income in the ledger beside paid sales, per month.
WITH amounts AS (
  SELECT record_date AS day, amount AS ledger, 0 AS offline, 0 AS online FROM cash_records WHERE type = 'debit' AND category = 'Penjualan'
  UNION ALL
  SELECT sale_date, 0, total_price, 0 FROM offline_sales WHERE payment_status IS NULL OR payment_status = 'Lunas'
  UNION ALL
  SELECT transfer_date, 0, 0, total_price FROM online_sales
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(ledger) AS DECIMAL(20,2)) AS ledger,
       CAST(sum(offline) AS DECIMAL(20,2)) AS offline_paid, CAST(sum(online) AS DECIMAL(20,2)) AS online_paid,
       CAST(sum(ledger) - sum(offline) - sum(online) AS DECIMAL(22,2)) AS difference
FROM amounts WHERE day IS NOT NULL GROUP BY 1
