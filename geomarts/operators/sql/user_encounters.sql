WITH sent AS (SELECT DISTINCT user_id, lat, lon, event_ts FROM geocoded_all WHERE event_ts IS NOT NULL)
SELECT least(a.user_id, b.user_id) AS user_left, greatest(a.user_id, b.user_id) AS user_right,
       min(b.event_ts) AS first_ts, max(b.event_ts) AS last_ts, count(DISTINCT CAST(b.event_ts AS DATE)) AS days
FROM sent a JOIN sent b ON b.event_ts BETWEEN a.event_ts AND a.event_ts + INTERVAL 15 MINUTE
WHERE a.user_id <> b.user_id AND abs(a.lat - b.lat) < 0.01
  AND 2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 1.0
GROUP BY ALL
