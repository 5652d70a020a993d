SELECT city, CAST(rn AS INTEGER) AS rank, lat, lon, users, messages
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY users DESC, messages DESC, lat, lon) AS rn
      FROM (SELECT city, lat, lon, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS messages
            FROM geocoded_all GROUP BY ALL))
WHERE rn <= 10
