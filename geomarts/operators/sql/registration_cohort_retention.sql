WITH last AS (SELECT CAST(date_trunc('week', max(date)) AS DATE) AS last_week FROM events_flatten_all
              WHERE event_type = 'message' AND user_id IS NOT NULL),
     sizes AS (SELECT cohort_week, zone_id, count(*) AS cohort_users FROM registration_grid GROUP BY ALL),
     weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM events_flatten_all
               WHERE event_type = 'message' AND user_id IS NOT NULL),
     act AS (SELECT g.cohort_week, g.zone_id, CAST((w.week - g.cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS n
             FROM registration_grid g JOIN weeks w USING (user_id) WHERE w.week >= g.cohort_week GROUP BY ALL)
SELECT s.cohort_week, s.zone_id, CAST(k.weeks_after AS INTEGER) AS weeks_after, CAST(s.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_users
FROM sizes s, last,
     LATERAL (SELECT unnest(range(0, CAST((last.last_week - s.cohort_week) / 7 AS INTEGER) + 1)) AS weeks_after) k
LEFT JOIN act a ON a.cohort_week = s.cohort_week AND a.zone_id IS NOT DISTINCT FROM s.zone_id AND a.weeks_after = k.weeks_after
