SELECT least(city, via) AS city_left, greatest(city, via) AS city_right,
       CAST(count(*) AS BIGINT) AS round_trips, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT user_id, city, last_ts, lead(city) OVER w AS via, lead(city, 2) OVER w AS back, lead(first_ts, 2) OVER w AS back_ts
      FROM town_visits WINDOW w AS (PARTITION BY user_id ORDER BY visit))
WHERE city = back AND back_ts <= last_ts + INTERVAL 7 DAY
GROUP BY ALL
