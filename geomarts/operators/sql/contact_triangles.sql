SELECT d.user_id, d.contacts, CAST(count(t.member) AS BIGINT) AS triangles,
       CASE WHEN d.contacts > 1 THEN count(t.member) / (d.contacts * (d.contacts - 1) / 2) END AS closed_share
FROM contact_degree d LEFT JOIN (SELECT unnest([a, b, c]) AS member FROM closed_circles) t ON t.member = d.user_id
GROUP BY d.user_id, d.contacts
