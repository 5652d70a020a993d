SELECT city, CAST(count(*) AS BIGINT) AS arrivals, CAST(count(DISTINCT user_id) AS BIGINT) AS travellers,
       count(DISTINCT user_id) / (SELECT count(*) FROM user_geo_mart_all WHERE travel_count > 1) AS share_of_travellers
FROM (SELECT user_id, unnest(travel_array[2:]) AS city FROM user_geo_mart_all)
GROUP BY city
