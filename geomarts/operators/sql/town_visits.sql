SELECT user_id, visit, min(city) AS city, min(effective_ts) AS first_ts, max(effective_ts) AS last_ts
FROM (SELECT g.user_id, g.city, g.effective_ts, sum(r.change) OVER (PARTITION BY g.user_id ORDER BY g.seq) AS visit
      FROM geocoded_ranked g JOIN route_rows r ON g.user_id = r.user_id AND g.seq = r.seq)
GROUP BY user_id, visit
