SELECT zone_id, CAST(row_number() OVER (ORDER BY activity DESC, zone_id) AS INTEGER) AS rank,
       activity, messages, reactions, subscriptions
FROM (SELECT zone_id, CAST(sum(week_message) AS BIGINT) AS messages, CAST(sum(week_reaction) AS BIGINT) AS reactions,
             CAST(sum(week_subscription) AS BIGINT) AS subscriptions,
             CAST(sum(week_message) + sum(week_reaction) + sum(week_subscription) AS BIGINT) AS activity
      FROM zone_geo_mart WHERE zone_id IS NOT NULL GROUP BY zone_id)
QUALIFY rank <= 10
