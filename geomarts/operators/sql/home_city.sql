SELECT user_id, city AS home_city, days AS streak_days, last_date AS streak_last_date
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_date DESC, city) AS rn
      FROM presence_streaks WHERE days >= 27)
WHERE rn = 1
