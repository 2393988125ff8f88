WITH listed AS (SELECT unnest(['request', 'contact', 'chat', 'communication']) AS name),
rankings AS (
    SELECT [a.name, b.name, c.name, d.name] AS sources
    FROM listed a, listed b, listed c, listed d
    WHERE list_unique([a.name, b.name, c.name, d.name]) = 4
),
revealed AS (
    SELECT site, phone, event_date, min(client_id) AS true_cid
    FROM form_hits JOIN eligible_orders USING (site, phone)
    WHERE order_day = event_date AND client_id NOT IN ('0', '', 'cidTest')
    GROUP BY site, phone, event_date
    HAVING count(DISTINCT client_id) = 1
),
picks AS (
    SELECT site, sources, true_cid, first(cid ORDER BY list_position(sources, source)) AS cid
    FROM revealed JOIN newest_touches USING (site, phone), rankings
    GROUP BY site, phone, event_date, sources, true_cid
)
SELECT site, array_to_string(sources, '>') AS ranking,
       sources = ['request', 'contact', 'chat', 'communication'] AS in_use,
       count(*) AS cases, count(*) FILTER (cid = true_cid) AS correct, correct / cases AS accuracy
FROM picks
GROUP BY site, sources
