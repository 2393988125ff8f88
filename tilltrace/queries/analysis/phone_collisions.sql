SELECT site, phone, count(DISTINCT prefix) AS prefixes,
       min(prefix) AS first_prefix, max(prefix) AS last_prefix,
       count(*) FILTER (is_order) AS orders, count(*) FILTER (NOT is_order) AS touches
FROM (
    SELECT *, left(regexp_replace(raw_phone, '[^0-9]', '', 'g'), -10) AS prefix
    FROM (
        SELECT site, phone, raw_phone, true AS is_order FROM all_orders
        UNION ALL SELECT site, phone, raw_phone, false FROM all_touches
    )
)
WHERE site IS NOT NULL AND length(prefix) >= 2
GROUP BY site, phone
HAVING prefixes >= 2
