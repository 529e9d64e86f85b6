-- Lines whose stored total differs from today's price.
WITH c AS (
  SELECT 'offline' AS channel, s.id, s.book_id, s.total_price AS stored,
         CAST(b.price * s.quantity AS DECIMAL(20,2)) AS current
  FROM offline_sales s JOIN books b ON b.id = s.book_id
  UNION ALL
  SELECT 'online', s.id, s.book_id, s.total_price,
         CAST(b.price * s.quantity + coalesce(s.shipping_cost, 0) AS DECIMAL(20,2))
  FROM online_sales s JOIN books b ON b.id = s.book_id
)
SELECT *, CAST(stored - current AS DECIMAL(20,2)) AS difference FROM c WHERE stored <> current
