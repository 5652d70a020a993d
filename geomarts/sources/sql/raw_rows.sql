SELECT event.datetime AS datetime, event.message AS message, event.message_from AS message_from,
       event.message_group AS message_group, event.message_id AS message_id, event.message_to AS message_to,
       event.message_ts AS message_ts, event.reaction_from AS reaction_from, event.reaction_type AS reaction_type,
       event.subscription_channel AS subscription_channel, event."user" AS "user",
       event_type, lat, lon, date
FROM raw_events
