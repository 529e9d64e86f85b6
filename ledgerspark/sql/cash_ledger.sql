-- Kredit entries recorded from 2025-01-01 to 2025-06-30.
SELECT *, strftime(record_date, '%d-%m-%Y') AS record_date_formatted
FROM cash_records
WHERE record_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND type = 'kredit'
