WITH active AS (SELECT DISTINCT user_id, date AS day FROM geocoded_all),
  latest AS (
    SELECT a.user_id, a.day, arg_max(g.city, (g.effective_ts, coalesce(g.message_id, -1), g.date, g.lat, g.lon)) AS act_city
    FROM active a JOIN geocoded_all g ON g.user_id = a.user_id AND g.date <= a.day GROUP BY ALL),
  stays AS (
    SELECT a.user_id, a.day, s.city, least(s.last_date, a.day) AS until
    FROM active a JOIN presence_streaks s ON s.user_id = a.user_id AND s.first_date + 26 <= least(s.last_date, a.day)),
  homes AS (
    SELECT user_id, day, city AS home_city
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY until DESC, city) AS rn FROM stays) WHERE rn = 1),
  states AS (
    SELECT *, lag(act_city) OVER w AS act_before, lag(home_city) OVER w AS home_before, row_number() OVER w AS rn
    FROM latest LEFT JOIN homes USING (user_id, day) WINDOW w AS (PARTITION BY user_id ORDER BY day))
SELECT user_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS DATE) AS valid_to,
       act_city, home_city
FROM states WHERE rn = 1 OR act_city <> act_before OR home_city IS DISTINCT FROM home_before
