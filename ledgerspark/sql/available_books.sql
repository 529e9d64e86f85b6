-- Available books with their position by name, case and accents ignored.
SELECT row_number() OVER (ORDER BY lower(strip_accents(name)), id) AS pos, *
FROM books WHERE lower(strip_accents(availability)) = 'tersedia'
