-- Available books whose name holds 'JILID 2'.
SELECT id, name FROM books
WHERE contains(lower(name), lower('JILID 2')) AND coalesce(availability = 'Tersedia', false)
