SELECT a.user_id AS user_left, b.user_id AS user_right, a.city AS city_left, b.city AS city_right,
       a.event_ts AS ts_left, a.timezone AS tz_left,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
FROM last_location_all a JOIN last_location_all b ON a.user_id < b.user_id
