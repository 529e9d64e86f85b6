-- Whole catalog with its position by name.
SELECT row_number() OVER (ORDER BY lower(strip_accents(name)), id) AS pos, * FROM books
