SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMP) AS processed_at
FROM (SELECT date FROM raw_events UNION ALL SELECT date FROM resent_events UNION ALL SELECT date FROM event_lines)
