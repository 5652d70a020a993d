SELECT user_id, message_id, date, event_ts, effective_ts, lat, lon, city, change AS city_change
FROM (SELECT *, CASE WHEN lag(city) OVER (PARTITION BY user_id ORDER BY seq) IS DISTINCT FROM city THEN 1 ELSE 0 END AS change
      FROM geocoded_ranked)
