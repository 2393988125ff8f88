SELECT o.date, doc, site, phone, cid, amount
FROM eligible_orders o LEFT JOIN best_touches USING (site, phone)
WHERE order_day = DATE '2024-01-30'
