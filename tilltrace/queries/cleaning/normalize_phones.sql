SELECT date, doc, phone, raw_site AS site, amount FROM all_orders
