SELECT user_id, city, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city ORDER BY date) AS INTEGER) AS island
      FROM presence_days)
GROUP BY user_id, city, island
