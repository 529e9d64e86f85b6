-- Daily cash in, out and running balance.
WITH d AS (
  SELECT record_date AS day,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'debit'), 0) AS DECIMAL(20,2)) AS debit,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'kredit'), 0) AS DECIMAL(20,2)) AS kredit
  FROM cash_records WHERE record_date IS NOT NULL GROUP BY 1
)
SELECT day, debit, kredit, CAST(debit - kredit AS DECIMAL(21,2)) AS net,
       CAST(sum(debit - kredit) OVER (ORDER BY day) AS DECIMAL(22,2)) AS balance
FROM d
