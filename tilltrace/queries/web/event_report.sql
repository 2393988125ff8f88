SELECT view_id, category, client_id, label, event_date,
       count(DISTINCT session_id) AS unique_events, count(*) AS hits
FROM web_events
GROUP BY ALL
