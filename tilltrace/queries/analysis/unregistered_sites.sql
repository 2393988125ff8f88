WITH volumes AS (
    SELECT site, count(amount) AS orders, count(*) - count(amount) AS touches,
           coalesce(sum(amount), 0) AS revenue
    FROM (
        SELECT site, finite_amount AS amount FROM all_orders
        UNION ALL SELECT site, NULL FROM all_touches
    ) ANTI JOIN sites USING (site)
    GROUP BY site
)
SELECT v.*, s.site AS suggestion
FROM volumes v
LEFT JOIN sites s ON s.site = regexp_replace(
    translate(v.site, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '^www\.', ''
)
