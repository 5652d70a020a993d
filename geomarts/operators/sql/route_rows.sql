SELECT user_id, seq, city,
       CASE WHEN lag(city) OVER (PARTITION BY user_id ORDER BY seq) IS DISTINCT FROM city THEN 1 ELSE 0 END AS change,
       lat, lon,
       lag(lat) OVER (PARTITION BY user_id ORDER BY seq) AS plat,
       lag(lon) OVER (PARTITION BY user_id ORDER BY seq) AS plon,
       lag(city) OVER (PARTITION BY user_id ORDER BY seq) AS pcity
FROM geocoded_ranked
