-- Month bounds and default chart range for every sale day.
SELECT day, date_trunc('month', day)::DATE AS month_start, last_day(day) AS month_end,
       (day - INTERVAL 1 MONTH)::DATE AS chart_start, day AS chart_end
FROM (SELECT DISTINCT CAST(sale_date AS DATE) AS day FROM offline_sales WHERE sale_date IS NOT NULL)
