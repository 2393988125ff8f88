SELECT date, doc, amount, value FROM all_orders
