SELECT o.site, o.phone, doc, o.loaded_at,
       CASE WHEN touched_at <= o.loaded_at THEN 'at_once' WHEN touched_at IS NOT NULL THEN 'waited'
            ELSE 'expired' END AS outcome,
       first_cid,
       CASE WHEN touched_at IS NOT NULL THEN greatest(touched_at, o.loaded_at) END AS released_at
FROM eligible_orders o
LEFT JOIN (
    SELECT site, phone, min(loaded_at) AS touched_at,
           first(cid ORDER BY loaded_at, cid DESC) AS first_cid
    FROM valid_touches
    GROUP BY site, phone
) t ON t.site = o.site AND t.phone = o.phone AND touched_at <= o.loaded_at + INTERVAL 72 HOUR
