SELECT user_id, act_city, home_city, travel_count, CAST(to_json(travel_array) AS VARCHAR) AS travel_array,
       local_time, time_utc, timezone
FROM user_geo_mart_all
