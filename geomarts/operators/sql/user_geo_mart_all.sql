SELECT l.user_id, l.city AS act_city, h.home_city, r.travel_count, r.travel_array,
       CAST(timezone(l.timezone, timezone('UTC', l.event_ts)) AS TIMESTAMP) AS local_time,
       l.event_ts AS time_utc, l.timezone
FROM last_location_all l JOIN travel_route_all r USING (user_id) LEFT JOIN home_city h USING (user_id)
