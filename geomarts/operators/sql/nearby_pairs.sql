SELECT user_left, user_right, city_left AS zone_id, distance_km
FROM located_pairs WHERE city_left = city_right AND distance_km <= 1.0
