SELECT DISTINCT least(user_id, peer_id) AS user_left, greatest(user_id, peer_id) AS user_right
FROM events_flatten_all
WHERE event_type = 'message' AND user_id IS NOT NULL AND peer_id IS NOT NULL AND user_id <> peer_id
