SELECT id AS zone_key,
       regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
       TRY_CAST(replace(trim(geo_lat), ',', '.') AS DOUBLE) AS lat,
       TRY_CAST(replace(trim(geo_lon), ',', '.') AS DOUBLE) AS lon,
       timezone
FROM cities
