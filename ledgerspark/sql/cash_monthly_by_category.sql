-- Monthly cash totals per type and category.
SELECT date_trunc('month', record_date)::DATE AS month, type, coalesce(category, '') AS category,
       count(*) AS entries, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM cash_records WHERE record_date IS NOT NULL GROUP BY ALL
