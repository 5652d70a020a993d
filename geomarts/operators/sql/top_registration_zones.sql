SELECT zone_id, CAST(row_number() OVER (ORDER BY registrations DESC, zone_id) AS INTEGER) AS rank, registrations
FROM (SELECT zone_id, CAST(sum(week_user) AS BIGINT) AS registrations
      FROM zone_geo_mart WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING sum(week_user) > 0)
QUALIFY rank <= 10
