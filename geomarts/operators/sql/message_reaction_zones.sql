SELECT t.zone_id, r.reaction_type, CAST(count(*) AS BIGINT) AS reactions, CAST(count(DISTINCT r.user_id) AS BIGINT) AS reactors
FROM (SELECT * FROM events_flatten_all WHERE event_type = 'reaction') r
LEFT JOIN (SELECT message_id, city AS zone_id FROM
             (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY effective_ts NULLS FIRST, message_id NULLS FIRST,
                      date NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS rn FROM geocoded_all WHERE message_id IS NOT NULL)
           WHERE rn = 1) t USING (message_id)
GROUP BY ALL
