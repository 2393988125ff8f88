SELECT source, priority, date, raw_phone AS phone, raw_site AS site, cid
FROM all_touches
WHERE status NOT IN ('short_phone', 'bad_id')
