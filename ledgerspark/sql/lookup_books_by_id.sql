-- Books named by change requests, found or not.
WITH ids AS (
  SELECT DISTINCT TRY_CAST(trim(target_ref) AS BIGINT) AS id FROM record_changes
  WHERE target = 'books' AND regexp_matches(trim(target_ref), '^[+-]?[0-9]+$')
)
SELECT ids.id, b.id IS NOT NULL AS found, b.name, b.price
FROM ids LEFT JOIN books b ON b.id = ids.id WHERE ids.id IS NOT NULL
