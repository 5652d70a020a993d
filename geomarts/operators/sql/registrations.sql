SELECT user_id, message_id, event_ts AS registration_ts, date, city AS zone_id
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY coalesce(event_ts, CAST(date AS TIMESTAMP)) NULLS FIRST,
                     message_id NULLS FIRST, date NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS rn
      FROM nearest_all WHERE event_type = 'message' AND user_id IS NOT NULL)
WHERE rn = 1
