-- Every sale line of both channels with names.
SELECT 'offline' AS channel, s.id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, s.sale_date, CAST(NULL AS DATE) AS transfer_date,
       s.book_id, k.name AS book_name, b.name AS buyer_name, s.quantity, CAST(s.total_price AS DECIMAL(12,2)) AS goods,
       CAST(0 AS DECIMAL(10,2)) AS shipping, s.total_price, s.payment_status
FROM offline_sales s LEFT JOIN books k ON k.id = s.book_id LEFT JOIN offline_buyers b ON b.id = s.buyer_id
UNION ALL
SELECT 'online', s.id, CAST(date_trunc('month', s.sale_date) AS DATE), s.sale_date, s.transfer_date, s.book_id, k.name, s.buyer_name, s.quantity,
       CAST(s.total_price - coalesce(s.shipping_cost, 0) AS DECIMAL(12,2)), coalesce(s.shipping_cost, 0), s.total_price, NULL
FROM online_sales s LEFT JOIN books k ON k.id = s.book_id
