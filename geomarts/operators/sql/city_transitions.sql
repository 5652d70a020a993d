SELECT from_city, to_city, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM (SELECT user_id, unnest(travel_array[1:len(travel_array) - 1]) AS from_city, unnest(travel_array[2:]) AS to_city
      FROM travel_route_all WHERE travel_count > 1)
GROUP BY ALL
