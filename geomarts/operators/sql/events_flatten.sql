SELECT event_type, date, user_id, event_ts, message_id, peer_id, group_id, channel_id, lat, lon
FROM events_flatten_all
