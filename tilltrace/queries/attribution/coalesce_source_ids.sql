SELECT o.date, doc, site, phone, cid
FROM eligible_orders o LEFT JOIN best_touches USING (site, phone)
