-- Shipped sales named by change requests, with book names.
WITH ids AS (
  SELECT DISTINCT TRY_CAST(trim(target_ref) AS BIGINT) AS id FROM record_changes
  WHERE target = 'online_sales' AND regexp_matches(trim(target_ref), '^[+-]?[0-9]+$')
)
SELECT s.*, k.name AS book_name, strftime(s.transfer_date, '%Y-%m-%d') AS transfer_date_formatted
FROM online_sales s JOIN ids ON ids.id = s.id JOIN books k ON k.id = s.book_id
