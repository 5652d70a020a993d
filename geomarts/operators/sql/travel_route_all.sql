SELECT user_id, CAST(count(*) AS BIGINT) AS travel_count, list(city ORDER BY seq) AS travel_array
FROM route_rows WHERE change = 1 GROUP BY user_id
