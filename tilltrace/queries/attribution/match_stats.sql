SELECT site, count(*) AS orders, count(cid) AS matched,
       round_even(10000 * matched / orders, 0) / 100 AS matched_pct
FROM day_attribution
GROUP BY site
