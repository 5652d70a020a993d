SELECT f.rid, z.city, z.timezone,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(z.lat) - radians(f.lat)) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(z.lat)) * pow(sin((radians(z.lon) - radians(f.lon)) / 2), 2)))) AS km
FROM flat_numbered f JOIN zones z ON f.located AND z.lat IS NOT NULL AND z.lon IS NOT NULL
