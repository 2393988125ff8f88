WITH logged AS (
    SELECT DISTINCT site, client_id AS cid, timezone('UTC', hit_at) AS hit_at, category, label
    FROM server_hits SEMI JOIN sites USING (site)
    WHERE client_id NOT IN ('', '0', 'cidTest')
), paused AS (
    SELECT *, hit_at - lag(hit_at) OVER (PARTITION BY site, cid ORDER BY hit_at) AS pause,
           CASE WHEN category = 'Order'
                THEN nullif(right(regexp_replace(label, '[^0-9]', '', 'g'), 10), '') END AS phone
    FROM logged
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY site, cid ORDER BY hit_at) AS visit_no
    FROM paused
)
SELECT site, cid, visit_no::INT AS visit_no, min(hit_at) AS started_at, max(hit_at) AS ended_at,
       count(*) AS hits, count(phone) AS forms,
       any_value(phone ORDER BY hit_at DESC, phone DESC) AS phone
FROM numbered
GROUP BY site, cid, visit_no
