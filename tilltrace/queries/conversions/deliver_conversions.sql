SELECT * EXCLUDE (answered)
FROM outbox_events JOIN receiver_answers ON answered IS NOT DISTINCT FROM label
WHERE run_date = DATE '2024-01-30'
