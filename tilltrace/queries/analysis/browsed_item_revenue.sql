WITH sold AS (
    SELECT row_number() OVER () AS number, site, cid, order_day, finite_amount
    FROM full_attribution
    WHERE cid IS NOT NULL
),
shares AS (
    SELECT *, finite_amount / count(*) OVER (PARTITION BY number) AS share
    FROM (
        SELECT DISTINCT number, site, cid, finite_amount, e.label AS item
        FROM sold
        JOIN sites s USING (site)
        LEFT JOIN (FROM web_events WHERE category IN ('Product', 'Cart') AND label IS NOT NULL) e
            ON e.view_id = s.view_id AND e.client_id = cid
            AND order_day - e.event_date BETWEEN 0 AND 44
    )
)
SELECT site, item, count(*) AS orders, count(DISTINCT cid) AS visitors, sum(share) AS revenue
FROM shares
GROUP BY ALL
