-- Shipped sales paid 2025-01-01 .. 2025-03-31 with book names.
SELECT s.id, s.buyer_name, s.buyer_address, k.name AS book_name, s.shipping_cost, s.total_price, s.quantity,
       strftime(s.sale_date, '%d-%m-%Y %H:%M') AS sale_date_formatted,
       strftime(s.transfer_date, '%d-%m-%Y') AS transfer_date_formatted
FROM online_sales s JOIN books k ON k.id = s.book_id
WHERE s.transfer_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
