SELECT user_id, message_id, date, event_ts, coalesce(event_ts, CAST(date AS TIMESTAMP)) AS effective_ts,
       lat, lon, city, timezone
FROM nearest_all
WHERE event_type = 'message' AND user_id IS NOT NULL AND city IS NOT NULL
