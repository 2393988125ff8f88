SELECT *,
       (SELECT count(*) FROM hit_touches WHERE d.run_date - date BETWEEN 0 AND 44) AS web_touches,
       (SELECT count(*) FROM logged_attempts a
        WHERE a.run_date = d.run_date AND category = 'Verified Order') AS attempts,
       (SELECT count(*) FROM logged_attempts a
        WHERE a.run_date = d.run_date AND category = 'Verified Order' AND NOT ok) AS failed_attempts
FROM (SELECT order_day AS run_date, count(*) AS orders FROM eligible_orders GROUP BY ALL) d
