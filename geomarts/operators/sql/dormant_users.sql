SELECT user_id, last_day, CAST(as_of - last_day AS INTEGER) AS idle_days
FROM (SELECT user_id, max(coalesce(CAST(event_ts AS DATE), date)) AS last_day FROM events_flatten_all
      WHERE user_id IS NOT NULL GROUP BY user_id),
     (SELECT max(date) AS as_of FROM events_flatten_all WHERE user_id IS NOT NULL)
WHERE as_of - last_day > 30
