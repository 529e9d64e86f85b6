-- The in-store sales export: today's unit price beside the stored total, NULL status as paid.
SELECT strftime(s.sale_date, '%d-%m-%Y %H:%M') AS "Tanggal Transaksi", b.name AS "Nama Pembeli", b.address AS "Alamat",
       k.name AS "Nama Kitab", s.quantity AS "Jumlah", k.price AS "Harga Satuan", s.total_price AS "Total Harga",
       coalesce(s.payment_status, 'Lunas') AS "Status Pembayaran"
FROM offline_sales s JOIN offline_buyers b ON b.id = s.buyer_id JOIN books k ON k.id = s.book_id
