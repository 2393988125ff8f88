WITH carts AS (
    SELECT site, client_id AS cid, max(event_date) AS last_cart
    FROM web_events JOIN sites USING (view_id)
    WHERE category = 'Cart' AND client_id NOT IN ('', '0', 'cidTest')
        AND event_date BETWEEN DATE '2023-12-17' AND DATE '2024-01-30'
    GROUP BY ALL
),
shown AS (
    SELECT site, phone, cid FROM valid_touches UNION SELECT site, phone, client_id FROM form_hits
)
SELECT *, EXISTS (
    FROM shown s JOIN eligible_orders USING (site, phone)
    WHERE s.site = carts.site AND s.cid = carts.cid
        AND order_day BETWEEN last_cart AND DATE '2024-01-30'
) AS bought
FROM carts
