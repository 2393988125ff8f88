WITH waits AS (
    SELECT f.site, f.phone, f.event_date, min(o.order_day - f.event_date) AS wait
    FROM (SELECT DISTINCT site, phone, event_date FROM form_hits) f
    LEFT JOIN eligible_orders o
        ON o.site = f.site AND o.phone = f.phone AND o.order_day - f.event_date BETWEEN 0 AND 44
    WHERE f.phone <> '' AND f.event_date IS NOT NULL
    GROUP BY f.site, f.phone, f.event_date
)
SELECT site, event_date, count(*) AS forms, count(wait) AS verified,
       verified / forms AS verified_rate, avg(wait) AS mean_wait_days
FROM waits
GROUP BY site, event_date
