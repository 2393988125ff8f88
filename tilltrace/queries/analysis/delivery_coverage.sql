WITH tried AS (
    SELECT run_date, category, tracker, [label] AS document, occurrence, bool_or(ok) AS ok
    FROM logged_attempts
    WHERE category = 'Verified Order'
    GROUP BY ALL
)
SELECT run_date, category, tracker, count(cid) AS due,
       count(cid) FILTER (ok) AS delivered,
       count(cid) FILTER (NOT ok) AS failed,
       count(cid) FILTER (ok IS NULL) AS unsent,
       coalesce(sum(value) FILTER (ok IS NOT TRUE), 0)::DOUBLE AS owed_value,
       count(*) FILTER (cid IS NULL AND ok) AS strays
FROM (SELECT *, [label] AS document FROM outbox_events)
FULL JOIN tried USING (run_date, category, tracker, document, occurrence)
GROUP BY ALL
