SELECT w.week, w.zone_id, w.messages, CAST(coalesce(p.messages, 0) AS BIGINT) AS prev_messages,
       CAST(w.messages - coalesce(p.messages, 0) AS BIGINT) AS change
FROM zone_week_messages w LEFT JOIN zone_week_messages p ON p.zone_id = w.zone_id AND p.week = w.week - INTERVAL 7 DAY
