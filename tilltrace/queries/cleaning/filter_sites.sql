SELECT date, doc, raw_phone AS phone, site, amount
FROM all_orders
WHERE site IN (SELECT site FROM sites)
