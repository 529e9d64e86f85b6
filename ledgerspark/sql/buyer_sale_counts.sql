-- Sale lines per in-store buyer.
SELECT b.id AS buyer_id, count(s.id) AS sales
FROM offline_buyers b LEFT JOIN offline_sales s ON s.buyer_id = b.id GROUP BY b.id
