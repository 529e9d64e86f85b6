-- Transfer dates whose day and month can be swapped.
WITH cells AS (
  SELECT file_id, row_no, regexp_replace(coalesce(list_filter(cells, lambda c: c.header = 'Tanggal Transfer')[1].value, ''), '^\s+|\s+$', '', 'g') AS raw
  FROM workbook_rows WHERE sheet_kind = 'online_sales'
), parts AS (
  SELECT *, try_cast(raw[1:2] AS INT) AS a, try_cast(raw[4:5] AS INT) AS b, try_cast(raw[7:10] AS INT) AS y
  FROM cells WHERE regexp_full_match(raw, '[0-9]{2}-[0-9]{2}-[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}')
)
SELECT file_id, row_no, raw, make_date(y, a, b) AS imported, make_date(y, b, a) AS day_first
FROM parts WHERE a BETWEEN 1 AND 12 AND b BETWEEN 1 AND 12 AND a <> b
