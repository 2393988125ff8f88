SELECT o.date, o.doc, o.site, o.phone, t.cid, t.source, t.date AS touch_date
FROM (SELECT *, row_number() OVER () AS number FROM eligible_orders) o
LEFT JOIN valid_touches t ON t.site = o.site AND t.phone = o.phone AND t.date <= o.date
QUALIFY row_number() OVER (PARTITION BY o.number ORDER BY t.standing) = 1
