SELECT date, doc, raw_phone AS phone, raw_site AS site, amount
FROM all_orders
WHERE order_day = DATE '2024-01-30'
