SELECT p.user_left AS a, p.user_right AS b, q.user_right AS c
FROM contact_pairs p JOIN contact_pairs q ON p.user_right = q.user_left
JOIN contact_pairs r ON r.user_left = p.user_left AND r.user_right = q.user_right
