-- The shipped sales export.
SELECT strftime(s.sale_date, '%d-%m-%Y %H:%M') AS "Tanggal Transaksi", strftime(s.transfer_date, '%d-%m-%Y') AS "Tanggal Transfer",
       s.buyer_name AS "Nama Pembeli", s.buyer_address AS "Alamat Pengiriman", k.name AS "Nama Kitab", s.quantity AS "Jumlah",
       k.price AS "Harga Kitab", s.shipping_cost AS "Ongkir", s.total_price AS "Total Harga"
FROM online_sales s JOIN books k ON k.id = s.book_id
