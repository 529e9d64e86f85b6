-- Truncated dotted rupiah of every line total.
WITH l AS (SELECT 'offline' AS channel, id, total_price FROM offline_sales
           UNION ALL SELECT 'online', id, total_price FROM online_sales),
t AS (SELECT *, CAST(trunc(total_price) AS BIGINT) AS w FROM l)
SELECT channel, id,
       CASE WHEN w < 0 THEN '-' ELSE '' END || replace(format('{:,}', abs(w)), ',', '.') AS rupiah,
       'Rp ' || CASE WHEN total_price < 0 THEN '-' ELSE '' END
             || replace(format('{:,}', CAST(trunc(abs(total_price)) AS BIGINT)), ',', '.')
             || CASE WHEN abs(total_price) - trunc(abs(total_price)) = 0 THEN ''
                     ELSE ',' || rtrim(substr(CAST(abs(total_price) - trunc(abs(total_price)) AS VARCHAR), 3), '0') END AS display
FROM t
