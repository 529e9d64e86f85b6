-- Runs of equal unit price per book; cents are rounded half up in whole numbers.
WITH lines AS (
  SELECT book_id, sale_date, 0 AS channel, id, quantity, CAST(total_price * 100 AS HUGEINT) AS cents
  FROM offline_sales WHERE quantity > 0 AND sale_date IS NOT NULL
  UNION ALL
  SELECT book_id, sale_date, 1, id, quantity, CAST((total_price - coalesce(shipping_cost, 0)) * 100 AS HUGEINT)
  FROM online_sales WHERE quantity > 0 AND sale_date IS NOT NULL
), priced AS (
  SELECT *, CAST(sign(cents) * ((2 * abs(cents) + quantity) // (2 * quantity)) AS BIGINT) AS unit FROM lines
), marked AS (
  SELECT *, coalesce(unit IS DISTINCT FROM lag(unit) OVER w OR row_number() OVER w = 1, true) AS starts
  FROM priced WINDOW w AS (PARTITION BY book_id ORDER BY sale_date, channel, id, unit)
), numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY book_id ORDER BY sale_date, channel, id, unit ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
), runs AS (
  SELECT book_id, run, any_value(unit) AS unit, min(sale_date) AS valid_from, count(*) AS lines FROM numbered GROUP BY book_id, run
)
SELECT book_id, CAST(run AS BIGINT) AS run, CAST(CAST(unit AS DECIMAL(20,2)) / 100 AS DECIMAL(10,2)) AS unit_price, valid_from,
       lead(valid_from) OVER (PARTITION BY book_id ORDER BY run) AS valid_to, lines
FROM runs
