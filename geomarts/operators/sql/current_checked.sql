SELECT date, event_type, lat, lon,
  coalesce(event_type IN ('message', 'reaction', 'subscription'), false) AS known,
  CASE WHEN event_type = 'message' THEN message_from
       WHEN event_type = 'reaction' THEN
         CASE WHEN regexp_full_match(reaction_from, '[ \t\n\r\f\x0B]*[0-9]{1,18}[ \t\n\r\f\x0B]*')
              THEN CAST(regexp_extract(reaction_from, '[0-9]{1,18}') AS BIGINT) END
       ELSE
         CASE WHEN regexp_full_match("user", '[ \t\n\r\f\x0B]*[0-9]{1,18}[ \t\n\r\f\x0B]*')
              THEN CAST(regexp_extract("user", '[0-9]{1,18}') AS BIGINT) END
  END AS user_id,
  CASE WHEN regexp_full_match(CASE WHEN event_type = 'message' THEN message_ts ELSE datetime END,
                              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
       THEN TRY_CAST(substr(CASE WHEN event_type = 'message' THEN message_ts ELSE datetime END, 1, 26) AS TIMESTAMP)
  END AS event_ts
FROM current_events
