SELECT user_id, message_id, date, event_ts, effective_ts, lat, lon, city FROM geocoded_all
