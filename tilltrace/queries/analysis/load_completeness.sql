SELECT feed, wait_hours, count(*) AS dated,
       count(*) FILTER (loaded_at < day + to_hours(24 + wait_hours)) AS loaded,
       loaded / dated AS share
FROM (
    SELECT *, unnest([0, 1, 3, 6, 12, 24, 72, 168]) AS wait_hours
    FROM (
        SELECT 'orders' AS feed, order_day AS day, loaded_at FROM eligible_orders
        UNION ALL SELECT source, date::DATE, loaded_at FROM valid_touches
        UNION ALL
        SELECT 'web', event_date, timezone('UTC', loaded_at) FROM form_hits WHERE phone <> ''
    )
)
WHERE day IS NOT NULL
GROUP BY feed, wait_hours
