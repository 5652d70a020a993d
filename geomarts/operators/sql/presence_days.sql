SELECT DISTINCT user_id, date, city FROM geocoded_all
