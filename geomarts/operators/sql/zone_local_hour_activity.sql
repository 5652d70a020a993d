SELECT city, CAST(hour(local_time) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM message_local_time GROUP BY ALL
