-- Daily revenue of both channels from 2025-01-01 to 2025-03-31, every day present.
WITH spine AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY) AS t(d)
), offline_days AS (
  SELECT CAST(sale_date AS DATE) AS day, sum(total_price) AS revenue
  FROM offline_sales
  WHERE CAST(sale_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  GROUP BY 1
), online_days AS (
  SELECT CAST(sale_date AS DATE) AS day, sum(total_price) AS revenue
  FROM online_sales
  WHERE CAST(sale_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
    AND transfer_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  GROUP BY 1
)
SELECT s.day,
       CAST(coalesce(f.revenue, 0) AS DECIMAL(20,2)) AS offline_revenue,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS online_revenue
FROM spine s
LEFT JOIN offline_days f ON f.day = s.day
LEFT JOIN online_days o ON o.day = s.day
