SELECT channel_id, CAST(count(DISTINCT user_id) AS BIGINT) AS subscribers, CAST(count(*) AS BIGINT) AS subscription_rows,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM events_flatten_all WHERE event_type = 'subscription' AND channel_id IS NOT NULL
GROUP BY channel_id
