-- Ledger entries named by change requests, found or not.
WITH ids AS (
  SELECT DISTINCT TRY_CAST(trim(target_ref) AS BIGINT) AS id FROM record_changes
  WHERE target = 'cash_records' AND regexp_matches(trim(target_ref), '^[+-]?[0-9]+$')
)
SELECT ids.id, c.id IS NOT NULL AS found, c.type, c.amount, c.record_date
FROM ids LEFT JOIN cash_records c ON c.id = ids.id WHERE ids.id IS NOT NULL
