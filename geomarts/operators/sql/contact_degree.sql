SELECT user_id, CAST(count(*) AS BIGINT) AS contacts
FROM (SELECT user_left AS user_id FROM contact_pairs UNION ALL SELECT user_right FROM contact_pairs)
GROUP BY user_id
