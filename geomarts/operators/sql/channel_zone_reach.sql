SELECT m.channel_id, u.act_city AS zone_id, CAST(count(DISTINCT m.user_id) AS BIGINT) AS subscribers
FROM memberships m JOIN user_geo_mart_all u USING (user_id)
GROUP BY ALL
