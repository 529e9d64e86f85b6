-- Dashboard figures for March 2026.
SELECT (SELECT count(*) FROM books) AS books,
       (SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) FROM offline_sales
         WHERE CAST(sale_date AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS offline_revenue,
       (SELECT CAST(coalesce(sum(total_price), 0) AS DECIMAL(20,2)) FROM online_sales
         WHERE transfer_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS online_revenue,
       (SELECT CAST(coalesce(sum(shipping_cost), 0) AS DECIMAL(20,2)) FROM online_sales
         WHERE transfer_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31') AS shipping
