SELECT site, date_trunc('hour', o.date) AS hour_start, count(*) AS orders, count(cid) AS matched,
       round_even(10000 * matched / orders, 0) / 100 AS matched_pct
FROM eligible_orders o LEFT JOIN best_touches USING (site, phone)
GROUP BY site, hour_start
