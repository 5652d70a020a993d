SELECT user_id, act_city, home_city, travel_count, travel_array, local_time, time_utc, timezone
FROM user_geo_mart_all
