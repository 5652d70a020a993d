SELECT user_id, CAST(rn AS INTEGER) AS rank, partner_id, distance_km
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance_km, partner_id) AS rn
      FROM (SELECT user_left AS user_id, user_right AS partner_id, distance_km FROM friend_candidates WHERE city_left = city_right
            UNION ALL
            SELECT user_right, user_left, distance_km FROM friend_candidates WHERE city_left = city_right))
WHERE rn <= 3
