SELECT user_left, user_right, (SELECT processed_at FROM run_stamp) AS processed_dttm, city_left AS zone_id,
       CAST(timezone(tz_left, timezone('UTC', ts_left)) AS TIMESTAMP) AS local_time
FROM friend_candidates WHERE city_left = city_right
