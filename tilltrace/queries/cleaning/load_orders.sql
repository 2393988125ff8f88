SELECT order_day, date, doc, site, phone, amount,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN phone IS NULL OR phone = '' THEN 'no_phone'
            WHEN site IN (SELECT site FROM sites) THEN 'ok'
            ELSE 'unknown_site' END AS status
FROM all_orders
