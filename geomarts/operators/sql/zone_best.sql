SELECT rid, first(city ORDER BY km, city) AS city, first(timezone ORDER BY km, city) AS timezone, min(km) AS distance_km
FROM zone_distances GROUP BY rid
