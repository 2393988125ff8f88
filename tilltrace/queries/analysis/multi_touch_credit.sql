WITH steps AS (
    SELECT o.site, o.number, o.finite_amount AS amount, coalesce(t.source, 'none') AS source,
           row_number() OVER (PARTITION BY o.number ORDER BY t.date, t.priority) AS place,
           count(*) OVER (PARTITION BY o.number) AS steps
    FROM (SELECT *, row_number() OVER () AS number FROM eligible_orders) o
    LEFT JOIN (SELECT DISTINCT source, priority, site, phone, date, cid FROM valid_touches) t
        ON t.site = o.site AND t.phone = o.phone
        AND t.date BETWEEN o.date - INTERVAL 1080 HOUR AND o.date
)
SELECT site, source, count(DISTINCT number) AS orders,
       sum(if(place = 1, amount, 0)) AS first_credit,
       sum(if(place = steps, amount, 0)) AS last_credit,
       sum(amount / steps) AS linear_credit
FROM steps
GROUP BY site, source
