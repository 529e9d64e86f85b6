-- Screen labels of in-store sales.
SELECT s.id,
       CASE WHEN b.address IS NULL OR b.address = '' THEN b.name ELSE b.name || ' - ' || b.address END AS buyer_label,
       CASE WHEN b.address IS NULL OR b.address = '' THEN '-' ELSE b.address END AS address_label,
       CASE WHEN s.quantity IS NULL OR s.quantity = 0 THEN 1 ELSE s.quantity END AS quantity_label,
       CASE WHEN s.payment_status = 'Lunas' THEN 'Lunas' ELSE 'Belum Lunas' END AS status_label
FROM offline_sales s JOIN offline_buyers b ON b.id = s.buyer_id
