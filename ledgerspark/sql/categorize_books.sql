-- Shop category of every book.
SELECT id, CASE WHEN contains(lower(name), 'pelajaran') THEN 'pelajaran' ELSE 'pesantren' END AS category
FROM books
