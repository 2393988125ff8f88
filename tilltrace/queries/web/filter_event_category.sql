SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at)
FROM web_events
WHERE category = 'Order'
