SELECT g.user_id, g.message_id, g.date, g.event_ts, g.city,
       CAST(timezone(g.timezone, timezone('UTC', g.event_ts)) AS TIMESTAMP) AS local_time,
       m.act_city, m.home_city, m.travel_count
FROM geocoded_all g JOIN user_geo_mart_all m USING (user_id)
