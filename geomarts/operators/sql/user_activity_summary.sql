SELECT user_id,
       CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
       CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions,
       CAST(count(*) FILTER (WHERE event_type = 'message' AND located) AS BIGINT) AS located_messages,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts, CAST(count(DISTINCT date) AS BIGINT) AS active_days
FROM flat_numbered WHERE user_id IS NOT NULL GROUP BY user_id
