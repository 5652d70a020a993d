SELECT r.message_id, r.reactions, r.reactors, t.top_type, (k.message_id IS NOT NULL) AS known
FROM (SELECT message_id, CAST(count(*) AS BIGINT) AS reactions, CAST(count(DISTINCT user_id) AS BIGINT) AS reactors
      FROM events_flatten_all WHERE event_type = 'reaction' AND message_id IS NOT NULL GROUP BY message_id) r
LEFT JOIN (SELECT message_id, first(reaction_type ORDER BY n DESC, reaction_type) AS top_type
           FROM (SELECT message_id, reaction_type, count(*) AS n FROM events_flatten_all
                 WHERE event_type = 'reaction' AND message_id IS NOT NULL AND reaction_type IS NOT NULL GROUP BY ALL)
           GROUP BY message_id) t USING (message_id)
LEFT JOIN (SELECT DISTINCT message_id FROM events_flatten_all WHERE event_type = 'message' AND message_id IS NOT NULL) k
  USING (message_id)
