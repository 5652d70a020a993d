SELECT * FROM raw_rows WHERE date = DATE '2022-04-01'
