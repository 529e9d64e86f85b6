-- Revenue per calendar month for both channels.
WITH f AS (
  SELECT date_trunc('month', sale_date)::DATE AS month, sum(total_price) AS r, count(*) AS n
  FROM offline_sales WHERE sale_date IS NOT NULL GROUP BY 1
), o AS (
  SELECT date_trunc('month', transfer_date)::DATE AS month, sum(total_price) AS r, sum(shipping_cost) AS s, count(*) AS n
  FROM online_sales WHERE transfer_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(f.month, o.month) AS month,
       CAST(coalesce(f.r, 0) AS DECIMAL(20,2)) AS offline_revenue,
       CAST(coalesce(o.r, 0) AS DECIMAL(20,2)) AS online_revenue,
       CAST(coalesce(o.s, 0) AS DECIMAL(20,2)) AS shipping,
       coalesce(f.n, 0) AS offline_lines, coalesce(o.n, 0) AS online_lines
FROM f FULL OUTER JOIN o ON f.month = o.month
