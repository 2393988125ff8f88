WITH ages AS (
    SELECT site, source NOT IN ('web', 'none') AS in_warehouse,
           (SELECT min(o.order_day - event_date)
            FROM form_hits f
            WHERE f.site = o.site AND f.phone = o.phone AND client_id IS NOT NULL
                AND event_date <= o.order_day) AS age
    FROM full_attribution o
)
SELECT site, lookback_days, count(*) AS orders,
       count(*) FILTER (in_warehouse) AS warehouse_matched,
       count(*) FILTER (NOT in_warehouse AND age < lookback_days) AS web_matched,
       (warehouse_matched + web_matched) / orders AS rate
FROM (SELECT *, unnest(range(5, 95, 5))::INT AS lookback_days FROM ages)
GROUP BY site, lookback_days
