SELECT * FROM feed_quarantine
