SELECT user_left, user_right, city_left, city_right, distance_km
FROM located_pairs WHERE distance_km <= 1.0
