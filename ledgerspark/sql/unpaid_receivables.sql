-- Unpaid in-store lines per buyer as of 2026-07-01.
SELECT b.id AS buyer_id, b.name, b.address, count(*) AS unpaid_lines,
       CAST(sum(s.total_price) AS DECIMAL(20,2)) AS unpaid_total, min(s.sale_date) AS oldest_unpaid,
       CAST(DATE '2026-07-01' - CAST(min(s.sale_date) AS DATE) AS INT) AS age_days
FROM offline_buyers b JOIN offline_sales s ON s.buyer_id = b.id
WHERE s.payment_status = 'Belum Lunas'
GROUP BY b.id, b.name, b.address
