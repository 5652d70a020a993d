SELECT date, event_type, 'unknown_type' AS problem, CAST(count(*) AS BIGINT) AS rows
FROM current_checked WHERE NOT known GROUP BY ALL
UNION ALL
SELECT date, event_type, 'bad_user', CAST(count(*) AS BIGINT) FROM current_checked WHERE known AND user_id IS NULL GROUP BY ALL
UNION ALL
SELECT date, event_type, 'bad_time', CAST(count(*) AS BIGINT) FROM current_checked WHERE known AND event_ts IS NULL GROUP BY ALL
UNION ALL
SELECT date, event_type, 'no_position', CAST(count(*) AS BIGINT) FROM current_checked
WHERE lat IS NULL AND lon IS NULL GROUP BY ALL
UNION ALL
SELECT date, event_type, 'bad_position', CAST(count(*) AS BIGINT) FROM current_checked
WHERE NOT (lat IS NULL AND lon IS NULL)
  AND NOT (lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
GROUP BY ALL
UNION ALL
SELECT date, event_type, 'duplicate', CAST(sum(n - 1) AS BIGINT)
FROM (SELECT date, event_type, count(*) AS n FROM current_events
      GROUP BY datetime, message, message_from, message_group, message_id, message_to, message_ts, reaction_from,
               reaction_type, subscription_channel, "user", event_type, lat, lon, date
      HAVING count(*) > 1)
GROUP BY ALL
UNION ALL
SELECT date, NULL, 'unparsed_line', CAST(count(*) AS BIGINT) FROM feed_quarantine GROUP BY date
