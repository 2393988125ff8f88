SELECT o.site, o.phone, b.phone AS near_phone,
       CASE hamming(o.phone, b.phone) WHEN 1 THEN 'digit' ELSE 'swap' END AS slip,
       b.cid, o.orders, count(*) OVER (PARTITION BY o.site, o.phone) AS suggestions
FROM (
    SELECT site, phone, count(*) AS orders
    FROM eligible_orders ANTI JOIN best_touches USING (site, phone)
    WHERE length(phone) = 10
    GROUP BY ALL
) o
JOIN best_touches b
    ON b.site = o.site AND length(b.phone) = 10 AND damerau_levenshtein(o.phone, b.phone) = 1
