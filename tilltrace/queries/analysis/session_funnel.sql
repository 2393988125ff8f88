WITH visits AS (
    SELECT site, session_id, min(event_date) AS event_date, list(category) AS seen
    FROM web_events JOIN sites USING (view_id)
    WHERE session_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY site, session_id
),
confirmed AS (
    SELECT DISTINCT site, session_id, true AS verified
    FROM form_hits JOIN eligible_orders USING (site, phone)
    WHERE order_day - event_date BETWEEN 0 AND 44
)
SELECT site, event_date, count(*) AS sessions,
       count(*) FILTER (list_contains(seen, 'Product')) AS saw_product,
       count(*) FILTER (list_contains(seen, 'Cart')) AS filled_cart,
       count(*) FILTER (list_contains(seen, 'Order')) AS sent_form,
       count(verified) AS verified
FROM visits LEFT JOIN confirmed USING (site, session_id)
GROUP BY site, event_date
