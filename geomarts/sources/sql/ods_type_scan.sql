SELECT * FROM current_events WHERE event_type = 'reaction'
