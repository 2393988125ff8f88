WITH daily AS (
    SELECT site, order_day, count(*) AS orders, count(cid) AS matched
    FROM full_attribution
    GROUP BY ALL
)
SELECT d.*, d.matched / d.orders AS rate, sum(p.matched) / sum(p.orders) AS baseline,
       d.orders >= 10
           AND coalesce(4 * d.matched * sum(p.orders) < 3 * d.orders * sum(p.matched), false)
           AS alert
FROM daily d
LEFT JOIN daily p ON p.site = d.site AND d.order_day - p.order_day BETWEEN 1 AND 14
GROUP BY d.site, d.order_day, d.orders, d.matched
