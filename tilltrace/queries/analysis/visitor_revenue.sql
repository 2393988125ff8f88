SELECT site, cid, count(*) AS orders, count(DISTINCT phone) AS phones,
       sum(finite_amount) AS revenue, min(date) AS first_order, max(date) AS last_order
FROM full_attribution
WHERE cid IS NOT NULL
GROUP BY site, cid
