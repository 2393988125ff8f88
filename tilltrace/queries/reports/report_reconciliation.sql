WITH reported AS (
    SELECT site, date, phone, cid, max(unique_events) AS events, true AS found
    FROM pulled_touches GROUP BY site, date, phone, cid
), computed AS (
    SELECT site, date, phone, cid, max(unique_events) AS events, true AS found
    FROM lookback_touches GROUP BY site, date, phone, cid
)
SELECT site, date,
       count(*) FILTER (r.found AND c.found) AS in_both,
       count(*) FILTER (c.found IS NULL) AS only_reports,
       count(*) FILTER (r.found IS NULL) AS only_events,
       count(*) FILTER (r.events <> c.events) AS count_differs
FROM reported r FULL JOIN computed c USING (site, date, phone, cid)
WHERE cid IS NOT NULL AND date IS NOT NULL AND phone <> ''
GROUP BY ALL
