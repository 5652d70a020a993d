SELECT * FROM raw_rows WHERE date NOT IN (SELECT DISTINCT date FROM resent_rows)
UNION ALL
SELECT * FROM resent_rows
