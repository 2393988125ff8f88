SELECT * EXCLUDE (occurrence) FROM outbox_events WHERE run_date = DATE '2024-01-30'
