-- The ledger export: every entry, then the blank row and the four footer rows.
WITH d AS (
  SELECT strftime(record_date, '%d-%m-%Y') AS "Tanggal",
         CASE WHEN type = 'debit' THEN 'Debit (Kas Masuk)' ELSE 'Kredit (Kas Keluar)' END AS "Jenis Transaksi",
         description AS "Keterangan", category AS "Kategori", CAST(amount AS DECIMAL(20,2)) AS "Jumlah"
  FROM cash_records
), s AS (
  SELECT CAST(coalesce(sum(amount) FILTER (WHERE type = 'debit'), 0) AS DECIMAL(20,2)) AS dd,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'kredit'), 0) AS DECIMAL(20,2)) AS kk
  FROM cash_records
)
SELECT * FROM d
UNION ALL SELECT '', '', '', '', NULL FROM s
UNION ALL SELECT 'RINGKASAN', '', '', '', NULL FROM s
UNION ALL SELECT 'Total Debit', '', '', '', dd FROM s
UNION ALL SELECT 'Total Kredit', '', '', '', kk FROM s
UNION ALL SELECT 'Saldo Akhir', '', '', '', CAST(dd - kk AS DECIMAL(20,2)) FROM s
