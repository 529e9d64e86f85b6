-- Unavailable books that still have sales.
WITH f AS (SELECT book_id, count(*) AS n, max(sale_date) AS last FROM offline_sales GROUP BY 1),
     o AS (SELECT book_id, count(*) AS n, max(sale_date) AS last FROM online_sales GROUP BY 1)
SELECT b.id AS book_id, b.name, b.availability, coalesce(f.n, 0) AS offline_lines, coalesce(o.n, 0) AS online_lines,
       greatest(f.last, o.last) AS last_sale
FROM books b LEFT JOIN f ON f.book_id = b.id LEFT JOIN o ON o.book_id = b.id
WHERE (b.availability IS NULL OR lower(strip_accents(b.availability)) <> 'tersedia')
  AND (f.n IS NOT NULL OR o.n IS NOT NULL)
