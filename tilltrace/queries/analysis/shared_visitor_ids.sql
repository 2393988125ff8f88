SELECT cid, count(DISTINCT phone) AS phones, count(DISTINCT site) AS sites, count(*) AS touches,
       (SELECT count(*) FROM best_touches b WHERE b.cid = t.cid) AS keys_won,
       (SELECT count(*) FROM best_touches b JOIN eligible_orders USING (site, phone)
        WHERE b.cid = t.cid) AS orders_won
FROM valid_touches t
GROUP BY cid
HAVING count(DISTINCT phone) >= 3
