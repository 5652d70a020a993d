SELECT event_type, user_id, date, city AS zone_id FROM nearest_all
UNION ALL
SELECT 'registration', user_id, date, zone_id FROM registrations
