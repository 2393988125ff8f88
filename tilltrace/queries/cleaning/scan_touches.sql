SELECT source, priority, date, phone, site, cid FROM raw_touches
