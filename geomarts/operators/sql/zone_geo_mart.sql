SELECT month, week, zone_id, week_message, week_reaction, week_subscription, week_user,
       CAST(sum(week_message) OVER m AS BIGINT) AS month_message,
       CAST(sum(week_reaction) OVER m AS BIGINT) AS month_reaction,
       CAST(sum(week_subscription) OVER m AS BIGINT) AS month_subscription,
       CAST(sum(week_user) OVER m AS BIGINT) AS month_user
FROM zone_weekly
WINDOW m AS (PARTITION BY month, zone_id)
