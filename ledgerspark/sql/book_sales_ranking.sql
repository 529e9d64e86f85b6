-- Books ranked by goods revenue over both channels.
WITH l AS (
  SELECT book_id, quantity AS off_q, 0 AS on_q, total_price AS v FROM offline_sales
  UNION ALL
  SELECT book_id, 0, quantity, total_price - coalesce(shipping_cost, 0) FROM online_sales
), g AS (
  SELECT l.book_id, b.name, CAST(sum(off_q) AS BIGINT) AS offline_units, CAST(sum(on_q) AS BIGINT) AS online_units,
         CAST(sum(v) AS DECIMAL(20,2)) AS revenue
  FROM l JOIN books b ON b.id = l.book_id GROUP BY l.book_id, b.name
)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INT) AS rank FROM g
