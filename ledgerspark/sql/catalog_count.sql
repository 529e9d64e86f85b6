-- Number of catalog titles.
SELECT count(*) AS books FROM books
