SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM web_events
WHERE DATE '2024-01-30' - event_date BETWEEN 0 AND 44 AND view_id IN (SELECT view_id FROM sites)
