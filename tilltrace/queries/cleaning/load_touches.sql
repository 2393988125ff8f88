SELECT source, priority, date, site, phone, cid, status FROM all_touches
