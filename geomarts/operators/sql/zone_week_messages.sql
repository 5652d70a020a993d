SELECT CAST(date_trunc('week', date) AS DATE) AS week, city AS zone_id, CAST(count(*) AS BIGINT) AS messages
FROM nearest_all WHERE event_type = 'message' AND city IS NOT NULL GROUP BY ALL
