SELECT user_id, message_id, date, event_ts, effective_ts, lat, lon, city, timezone
FROM geocoded_ranked WHERE rseq = 1
