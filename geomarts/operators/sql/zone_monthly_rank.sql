SELECT month, zone_id, messages, CAST(rank() OVER (PARTITION BY month ORDER BY messages DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT month, zone_id, month_message AS messages FROM zone_geo_mart WHERE zone_id IS NOT NULL)
