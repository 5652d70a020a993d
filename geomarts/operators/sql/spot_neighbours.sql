WITH spot AS (SELECT lat, lon, row_number() OVER (ORDER BY lat, lon) AS id FROM geocoded_all GROUP BY lat, lon)
SELECT a.id, a.lat, a.lon, b.id AS near_id, b.lat AS near_lat, b.lon AS near_lon
FROM spot a JOIN spot b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE 2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 0.1
