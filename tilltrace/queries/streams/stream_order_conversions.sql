SELECT * EXCLUDE (occurrence) FROM outbox_events
