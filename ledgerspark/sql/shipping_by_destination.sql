-- Shipped orders per place, beside the cheapest courier's price to it.
WITH orders AS (
    SELECT trim(regexp_replace(lower(buyer_address), '\s+', ' ', 'g')) AS address,
           coalesce(sum(shipping_cost), 0) AS shipping, count(*) = count(shipping_cost) AS known
    FROM online_sales WHERE sale_date IS NOT NULL
    GROUP BY buyer_name, buyer_address, transfer_date, date_trunc('second', sale_date)
), located AS (
    SELECT id, trim(regexp_extract(trim(regexp_replace(lower(name), '\s+', ' ', 'g')), '^[^,]*(,[^,]*)?')) AS place FROM areas
), floors AS (
    SELECT place, min(price) AS floor
    FROM located LEFT JOIN rate_card ON destination_area_id = located.id AND origin_area_id = 'AR0000001'
        AND lower(company) IN ('jnt', 'jne', 'sicepat')
    WHERE place <> '' GROUP BY place
), addresses AS (
    SELECT address, first(place ORDER BY length(place) DESC, place) AS place
    FROM (SELECT DISTINCT address FROM orders) JOIN floors ON contains(address, place) GROUP BY address
)
SELECT place, count(*) AS orders, CAST(sum(shipping) AS DECIMAL(20,2)) AS shipping, CAST(min(floor) AS DECIMAL(10,2)) AS floor,
       count(*) FILTER (known AND shipping < floor) AS below,
       CAST(coalesce(sum(floor - shipping) FILTER (known AND shipping < floor), 0) AS DECIMAL(20,2)) AS shortfall
FROM orders LEFT JOIN addresses USING (address) LEFT JOIN floors USING (place)
GROUP BY place
