SELECT r.user_id, CAST(date_trunc('week', r.date) AS DATE) AS cohort_week, r.zone_id FROM registrations r
