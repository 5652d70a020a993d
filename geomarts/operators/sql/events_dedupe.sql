SELECT DISTINCT * FROM current_events
