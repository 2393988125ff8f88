SELECT timezone('UTC', date) AS date, doc, phone, site, amount
FROM offline_orders
