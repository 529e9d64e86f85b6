-- Cash in, cash out and entries per record date.
SELECT record_date AS day, CAST(coalesce(sum(amount) FILTER (type = 'debit'), 0) AS DECIMAL(20,2)) AS debit,
       CAST(coalesce(sum(amount) FILTER (type = 'kredit'), 0) AS DECIMAL(20,2)) AS kredit, count(*) AS entries
FROM cash_records GROUP BY 1
