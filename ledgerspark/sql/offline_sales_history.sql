-- Unpaid in-store sales of 2025-01-01 .. 2025-03-31 with names.
SELECT s.id, b.name AS buyer_name, b.address, k.name AS book_name, s.quantity, s.total_price,
       s.payment_status, strftime(s.sale_date, '%d-%m-%Y %H:%M') AS sale_date_formatted
FROM offline_sales s JOIN offline_buyers b ON b.id = s.buyer_id JOIN books k ON k.id = s.book_id
WHERE CAST(s.sale_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  AND lower(s.payment_status) = 'belum lunas'
