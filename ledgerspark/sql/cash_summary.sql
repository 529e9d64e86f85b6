-- Cash in, cash out and balance over the whole ledger.
WITH t AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE type = 'debit'), 0) AS DECIMAL(20,2)) AS d,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'kredit'), 0) AS DECIMAL(20,2)) AS k
  FROM cash_records
)
SELECT d AS total_debit, k AS total_kredit, CAST(d - k AS DECIMAL(21,2)) AS total_kas,
       CASE WHEN d - k >= 0 THEN 'Saldo Positif' ELSE 'Saldo Negatif' END AS label
FROM t
