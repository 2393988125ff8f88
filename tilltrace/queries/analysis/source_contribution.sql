SELECT coalesce(a.site, 'ALL') AS site, coalesce(a.source, 'ALL') AS source, count(*) AS orders,
       sum(finite_amount) AS revenue, count(*) FILTER (sources = 1) AS sole_orders
FROM full_attribution a
GROUP BY CUBE (a.site, a.source)
HAVING count(*) > 0
