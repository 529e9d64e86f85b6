-- Shop badges: out of stock, new for the first three by name.
WITH o AS (SELECT *, row_number() OVER (ORDER BY lower(strip_accents(name)), id) AS p FROM books)
SELECT id, CASE WHEN NOT coalesce(availability = 'Tersedia', false) THEN 'Stok Habis'
                WHEN p <= 3 THEN 'Baru' END AS badge
FROM o
