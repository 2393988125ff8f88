WITH RECURSIVE pairs AS (
    SELECT DISTINCT phone, cid FROM valid_touches WHERE length(phone) = 10
), linking AS (
    SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY cid) <= 20
), links AS (
    SELECT DISTINCT a.phone, b.phone AS other FROM linking a JOIN linking b USING (cid)
), reach AS (
    SELECT phone AS start, phone FROM pairs
    UNION
    SELECT start, other FROM reach JOIN links USING (phone)
)
SELECT start AS phone, min(reach.phone) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY start
