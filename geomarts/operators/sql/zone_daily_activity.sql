SELECT date, city AS zone_id,
       CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS reactions,
       CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS subscriptions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM nearest_all GROUP BY date, city
