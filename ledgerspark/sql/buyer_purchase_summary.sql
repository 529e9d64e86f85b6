-- Purchases per in-store buyer.
SELECT b.id AS buyer_id, b.name, count(s.id) AS lines, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.total_price), 0) AS DECIMAL(20,2)) AS total,
       CAST(coalesce(sum(s.total_price) FILTER (WHERE s.payment_status = 'Belum Lunas'), 0) AS DECIMAL(20,2)) AS unpaid,
       min(s.sale_date) AS first_sale, max(s.sale_date) AS last_sale
FROM offline_buyers b LEFT JOIN offline_sales s ON s.buyer_id = b.id
GROUP BY b.id, b.name
