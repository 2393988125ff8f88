WITH matched AS (
    SELECT tracker, coalesce(b.cid, w.cid) AS cid, doc AS label, value
    FROM eligible_orders
    LEFT JOIN best_touches b USING (site, phone)
    LEFT JOIN (
        SELECT site, phone, first(cid ORDER BY date DESC NULLS LAST, cid DESC) AS cid
        FROM pulled_touches
        WHERE cid IS NOT NULL
        GROUP BY site, phone
    ) w USING (site, phone)
    WHERE order_day = DATE '2024-01-30' AND coalesce(b.cid, w.cid) IS NOT NULL
)
SELECT tracker, cid, 'Verified Order' AS category, cid AS action, label, value,
       row_number() OVER (PARTITION BY tracker, label ORDER BY value, cid)::INT AS occurrence,
       status_code, error
FROM matched JOIN receiver_answers ON answered IS NOT DISTINCT FROM label
