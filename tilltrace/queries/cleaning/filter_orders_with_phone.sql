SELECT date, doc, raw_phone AS phone, raw_site AS site, amount
FROM all_orders o
WHERE o.phone <> ''
