SELECT * EXCLUDE (priority) FROM newest_touches
