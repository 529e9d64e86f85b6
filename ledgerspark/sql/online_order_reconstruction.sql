-- Shipped lines regrouped into orders.
SELECT buyer_name, buyer_address, transfer_date, date_trunc('second', sale_date) AS sale_second,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(shipping_cost), 0) AS DECIMAL(20,2)) AS shipping,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total, min(id) AS first_id
FROM online_sales WHERE sale_date IS NOT NULL
GROUP BY buyer_name, buyer_address, transfer_date, date_trunc('second', sale_date)
