SELECT home_city, CAST(count(*) AS BIGINT) AS residents,
       CAST(count(*) FILTER (WHERE act_city <> home_city) AS BIGINT) AS away,
       count(*) FILTER (WHERE act_city <> home_city) / count(*) AS away_share
FROM user_geo_mart_all WHERE home_city IS NOT NULL GROUP BY home_city
