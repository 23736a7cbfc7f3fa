-- The first 5000 valid delay-log rows in file order.
SELECT * FROM ({delay_log_import}) ORDER BY log_row LIMIT 5000
