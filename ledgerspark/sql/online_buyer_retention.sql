-- Distinct buyers per month of first purchase and months since.
WITH bought AS (
  SELECT DISTINCT lower(regexp_replace(buyer_name, '^\s+|\s+$', '', 'g')) AS buyer, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM online_sales WHERE sale_date IS NOT NULL
), named AS (
  SELECT buyer, month, min(month) OVER (PARTITION BY buyer) AS cohort FROM bought WHERE buyer NOT IN ('', 'nan')
), sizes AS (
  SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM named GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_since, count(DISTINCT buyer) AS buyers, any_value(cohort_size) AS cohort_size
FROM named JOIN sizes USING (cohort) GROUP BY cohort, months_since
