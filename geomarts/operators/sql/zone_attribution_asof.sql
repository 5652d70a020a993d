SELECT e.event_type, e.user_id, e.event_ts, e.date, e.message_id, e.channel_id,
       (SELECT g.city FROM geocoded_all g WHERE g.user_id = e.user_id AND g.event_ts IS NOT NULL AND g.event_ts <= e.event_ts
        ORDER BY g.event_ts DESC, g.message_id DESC NULLS LAST, g.date DESC, g.lat DESC, g.lon DESC LIMIT 1) AS zone_id
FROM events_flatten_all e
WHERE e.event_type IN ('reaction', 'subscription') AND e.user_id IS NOT NULL AND e.event_ts IS NOT NULL
