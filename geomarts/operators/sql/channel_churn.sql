SELECT channel_id, user_id, last_day, followers, silent_followers
FROM (SELECT channel_id, user_id, last_day, CAST(count(*) OVER c AS BIGINT) AS followers,
             CAST(count(*) FILTER (last_day < DATE '2022-06-15') OVER c AS BIGINT) AS silent_followers
      FROM (SELECT DISTINCT channel_id, user_id FROM events_flatten_all
            WHERE event_type = 'subscription' AND user_id IS NOT NULL AND channel_id IS NOT NULL)
      JOIN (SELECT user_id, max(coalesce(CAST(event_ts AS DATE), date)) AS last_day FROM events_flatten_all GROUP BY user_id)
      USING (user_id)
      WINDOW c AS (PARTITION BY channel_id))
WHERE last_day < DATE '2022-06-15'
