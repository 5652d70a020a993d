SELECT DISTINCT user_id, channel_id FROM events_flatten_all
WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL
