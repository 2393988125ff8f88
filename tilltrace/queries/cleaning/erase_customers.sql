WITH seen AS (
    SELECT table_name, loaded_at::DATE AS load_day, cid,
           CASE WHEN length(phone) = 10 THEN phone END AS phone
    FROM (
        SELECT 'offline_orders' AS table_name, loaded_at, phone, NULL AS cid FROM all_orders
        UNION ALL SELECT source || '_touches', loaded_at, phone, cid FROM all_touches
        UNION ALL
        SELECT 'web_events', timezone('UTC', loaded_at),
               right(regexp_replace(label, '[^0-9]', '', 'g'), 10), client_id
        FROM web_events
    )
), requested AS (
    SELECT phone FROM all_orders WHERE amount < 0 AND length(phone) = 10 AND phone <> '0000000000'
), erased_ids AS (
    SELECT cid FROM seen WHERE cid NOT IN ('', '0', 'cidTest')
    GROUP BY cid HAVING bool_or(phone IN (FROM requested)) AND count(DISTINCT phone) <= 20
), marked AS (
    SELECT *, (phone IN (FROM requested)) IS TRUE AS has_phone,
           (cid IN (FROM erased_ids)) IS TRUE AS has_id
    FROM seen
)
SELECT table_name, load_day, count(*) AS rows_before, count(*) FILTER (has_phone) AS by_phone,
       count(*) FILTER (has_id AND NOT has_phone) AS by_id,
       count(*) FILTER (table_name = 'offline_orders' OR NOT (has_phone OR has_id)) AS rows_after
FROM marked
GROUP BY ALL
