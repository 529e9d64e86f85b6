-- In-store buyers with their position by name.
SELECT row_number() OVER (ORDER BY lower(strip_accents(name)), id) AS pos, id, name, address, dormitory
FROM offline_buyers
