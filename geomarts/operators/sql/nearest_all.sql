SELECT f.event_type, f.date, f.user_id, f.event_ts, f.message_id, f.peer_id, f.group_id, f.channel_id, f.lat, f.lon,
       b.city, b.distance_km, b.timezone, f.reaction_type, f.rid
FROM flat_numbered f LEFT JOIN zone_best b USING (rid)
