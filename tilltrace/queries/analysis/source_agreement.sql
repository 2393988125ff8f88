WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY site, source) AS keys
    FROM newest_touches JOIN sites USING (site)
)
SELECT site, a.source AS source_a, b.source AS source_b, a.keys AS keys_a, b.keys AS keys_b,
       count(*) AS shared_keys, count(*) FILTER (a.cid = b.cid) AS agreeing_keys,
       agreeing_keys / shared_keys AS agreement
FROM counted a JOIN counted b USING (site, phone)
WHERE a.priority < b.priority
GROUP BY site, a.source, b.source, a.keys, b.keys
