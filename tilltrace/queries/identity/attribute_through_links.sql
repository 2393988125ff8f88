WITH RECURSIVE pairs AS (
    SELECT DISTINCT phone, cid FROM valid_touches WHERE length(phone) = 10
), linking AS (
    SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY cid) <= 20
), links AS (
    SELECT DISTINCT a.phone, b.phone AS other FROM linking a JOIN linking b USING (cid)
), unknown AS (
    SELECT DISTINCT site, phone
    FROM eligible_orders ANTI JOIN best_touches USING (site, phone)
    WHERE length(phone) = 10
), reach (start, phone, hops) USING KEY (start, phone) AS (
    SELECT DISTINCT phone, phone, 0 FROM unknown
    UNION ALL
    SELECT DISTINCT r.start, l.other, r.hops + 1
    FROM reach r
    JOIN links l USING (phone)
    ANTI JOIN recurring.reach seen ON seen.start = r.start AND seen.phone = l.other
), nearest AS (
    SELECT site, start AS phone, r.phone AS via_phone, hops, cid
    FROM reach r JOIN best_touches b ON b.phone = r.phone
    QUALIFY row_number() OVER (PARTITION BY site, start ORDER BY hops, r.phone) = 1
)
SELECT * FROM unknown LEFT JOIN nearest USING (site, phone)
