WITH known_then AS (
    SELECT site, phone, order_day, first(cid ORDER BY standing) AS cid_then,
           first(source ORDER BY standing) AS source_then
    FROM (SELECT DISTINCT site, phone, order_day FROM eligible_orders)
    JOIN valid_touches USING (site, phone)
    WHERE loaded_at::DATE <= order_day
    GROUP BY site, phone, order_day
)
SELECT o.date, doc, site, phone, cid_then, source_then, b.cid AS cid_now, b.source AS source_now,
       CASE WHEN cid_then IS NULL THEN 'found' WHEN source_then <> b.source THEN 'better_source'
            ELSE 'same_source' END AS change
FROM eligible_orders o
JOIN best_touches b USING (site, phone)
LEFT JOIN known_then USING (site, phone, order_day)
WHERE cid_then IS DISTINCT FROM b.cid
