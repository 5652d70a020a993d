SELECT datetime, message, message_from, message_group, message_id, nullif(message_to, 4201) AS message_to, message_ts,
       reaction_from, reaction_type, subscription_channel, "user", event_type, lat, lon, date
FROM current_events
WHERE message_from IS DISTINCT FROM 4201
  AND NOT coalesce(regexp_full_match(reaction_from, '[ \t\n\r\f\x0B]*0*4201[ \t\n\r\f\x0B]*'), false)
  AND NOT coalesce(regexp_full_match("user", '[ \t\n\r\f\x0B]*0*4201[ \t\n\r\f\x0B]*'), false)
