SELECT g.group_id, g.messages, g.senders, g.first_ts, g.last_ts, c.main_city
FROM (SELECT group_id, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
             min(event_ts) AS first_ts, max(event_ts) AS last_ts
      FROM nearest_all WHERE event_type = 'message' AND group_id IS NOT NULL GROUP BY group_id) g
LEFT JOIN (SELECT group_id, first(city ORDER BY n DESC, city) AS main_city
           FROM (SELECT group_id, city, count(*) AS n FROM nearest_all
                 WHERE event_type = 'message' AND group_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL)
           GROUP BY group_id) c USING (group_id)
