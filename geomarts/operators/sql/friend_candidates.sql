SELECT p.user_left, p.user_right, p.city_left, p.city_right, p.distance_km, p.ts_left, p.tz_left
FROM located_pairs p
WHERE p.distance_km <= 1.0
  AND EXISTS (SELECT 1 FROM memberships a JOIN memberships b ON a.channel_id = b.channel_id
              WHERE a.user_id = p.user_left AND b.user_id = p.user_right)
  AND NOT EXISTS (SELECT 1 FROM contact_pairs c WHERE c.user_left = p.user_left AND c.user_right = p.user_right)
