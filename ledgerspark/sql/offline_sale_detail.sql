-- In-store sales named by change requests, with names.
WITH ids AS (
  SELECT DISTINCT TRY_CAST(trim(target_ref) AS BIGINT) AS id FROM record_changes
  WHERE target = 'offline_sales' AND regexp_matches(trim(target_ref), '^[+-]?[0-9]+$')
)
SELECT s.*, b.name AS buyer_name, k.name AS book_name
FROM offline_sales s JOIN ids ON ids.id = s.id
JOIN offline_buyers b ON b.id = s.buyer_id JOIN books k ON k.id = s.book_id
