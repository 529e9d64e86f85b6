-- Books with at least one percent of all sale lines.
WITH lines AS (SELECT book_id FROM offline_sales UNION ALL SELECT book_id FROM online_sales)
SELECT book_id, CAST(count(*) AS DOUBLE) AS lines FROM lines
GROUP BY book_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)
