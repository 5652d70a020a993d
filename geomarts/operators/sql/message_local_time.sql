SELECT user_id, message_id, date, city, event_ts, timezone,
       CAST(timezone(timezone, timezone('UTC', event_ts)) AS TIMESTAMP) AS local_time
FROM geocoded_all WHERE event_ts IS NOT NULL
