-- Revenue and lines of both channels per day of sale.
WITH lines AS (
  SELECT sale_date, total_price AS offline, 0 AS online, 1 AS offline_line, 0 AS online_line FROM offline_sales
  UNION ALL
  SELECT sale_date, 0, total_price, 0, 1 FROM online_sales
)
SELECT CAST(sale_date AS DATE) AS day, CAST(coalesce(sum(offline), 0) AS DECIMAL(20,2)) AS offline_revenue,
       CAST(coalesce(sum(online), 0) AS DECIMAL(20,2)) AS online_revenue,
       CAST(sum(offline_line) AS BIGINT) AS offline_lines, CAST(sum(online_line) AS BIGINT) AS online_lines
FROM lines WHERE sale_date IS NOT NULL GROUP BY 1
