SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(date_trunc('week', date) AS DATE) AS week, zone_id,
       CAST(count(*) FILTER (WHERE event_type = 'message') AS BIGINT) AS week_message,
       CAST(count(*) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS week_reaction,
       CAST(count(*) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS week_subscription,
       CAST(count(*) FILTER (WHERE event_type = 'registration') AS BIGINT) AS week_user
FROM activity_feed GROUP BY ALL
