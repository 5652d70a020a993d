SELECT act_city AS zone_id, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE home_city = act_city) AS BIGINT) AS locals,
       CAST(count(*) FILTER (WHERE home_city IS NOT NULL AND home_city <> act_city) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE home_city IS NULL) AS BIGINT) AS no_home
FROM user_geo_mart_all GROUP BY act_city
