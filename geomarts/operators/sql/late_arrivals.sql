SELECT date, event_type, CAST(count(*) AS BIGINT) AS all_rows,
       CAST(count(*) FILTER (WHERE event_ts IS NOT NULL AND CAST(event_ts AS DATE) < date) AS BIGINT) AS late_rows,
       CAST(max(date - CAST(event_ts AS DATE)) FILTER (WHERE event_ts IS NOT NULL AND CAST(event_ts AS DATE) < date) AS INTEGER) AS max_days_late
FROM events_flatten_all GROUP BY date, event_type
