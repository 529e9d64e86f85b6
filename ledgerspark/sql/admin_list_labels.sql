-- Labels of the catalog, shipped-sales and cash screens.
SELECT 'books' AS "table", id, 'availability' AS field, CASE WHEN availability = 'Tersedia' THEN 'Tersedia' ELSE 'Habis' END AS label
FROM books
UNION ALL
SELECT 'online_sales', id, 'transfer_date', coalesce(strftime(transfer_date, '%d-%m-%Y'), '-')
FROM online_sales WHERE book_id IN (SELECT id FROM books)
UNION ALL
SELECT 'online_sales', id, 'quantity', CASE WHEN quantity IS NULL OR quantity = 0 THEN '1' ELSE CAST(quantity AS VARCHAR) END
FROM online_sales WHERE book_id IN (SELECT id FROM books)
UNION ALL
SELECT 'cash_records', id, 'type', CASE WHEN type = 'debit' THEN 'Debit' ELSE 'Kredit' END FROM cash_records
UNION ALL
SELECT 'cash_records', id, 'category', CASE WHEN category IS NULL OR category = '' THEN '-' ELSE category END FROM cash_records
