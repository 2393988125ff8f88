SELECT site, phone,
       first(client_id ORDER BY event_date DESC, client_id DESC) FILTER (client_id IS NOT NULL)
           AS cid,
       max(event_date) FILTER (client_id IS NOT NULL) AS cid_date,
       max(event_date) AS last_date, count(DISTINCT session_id) AS sessions
FROM form_hits
WHERE event_date IS NOT NULL AND phone <> ''
GROUP BY site, phone
