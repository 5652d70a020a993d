SELECT user_id, city AS act_city, event_ts AS time_utc FROM last_location_all
