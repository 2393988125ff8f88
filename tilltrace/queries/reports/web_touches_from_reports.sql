SELECT * FROM pulled_touches
