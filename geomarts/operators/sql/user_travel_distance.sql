SELECT user_id, CAST(count(*) AS BIGINT) AS messages,
       coalesce(sum(CASE WHEN plat IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(lat) - radians(plat)) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END), 0.0) AS travel_km,
       CAST(sum(CASE WHEN pcity IS NOT NULL AND pcity <> city THEN 1 ELSE 0 END) AS BIGINT) AS town_changes
FROM route_rows GROUP BY user_id
