SELECT tracker, coalesce(b.cid, w.cid) AS cid, 'Verified Order Testing' AS category,
       coalesce(b.cid, w.cid) AS action, doc AS label, value, 200 AS status_code
FROM eligible_orders
LEFT JOIN best_touches b USING (site, phone)
LEFT JOIN (
    SELECT site, phone, first(cid ORDER BY date DESC, cid DESC) AS cid
    FROM lookback_touches
    WHERE cid IS NOT NULL
    GROUP BY site, phone
) w USING (site, phone)
WHERE order_day = DATE '2024-01-29' AND coalesce(b.cid, w.cid) IS NOT NULL
