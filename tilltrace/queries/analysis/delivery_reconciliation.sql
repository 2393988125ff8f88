WITH counts AS (
    SELECT tracker, category, label, coalesce(s.accepted, 0) AS accepted,
           coalesce(s.events, 0) AS events, coalesce(r.recorded, 0) AS recorded
    FROM (
        SELECT tracker, category, label, count(*) FILTER (ok) AS accepted,
               count(DISTINCT (run_date, occurrence)) FILTER (ok) AS events
        FROM logged_attempts GROUP BY ALL
    ) s
    FULL JOIN (
        SELECT tracker, category, label, count(*) AS recorded
        FROM (SELECT DISTINCT * FROM web_events) JOIN sites USING (view_id) GROUP BY ALL
    ) r USING (tracker, category, label)
)
SELECT *, CASE WHEN accepted = 0 AND recorded = 0 THEN 'failed'
               WHEN accepted = 0 THEN 'unreceipted'
               WHEN recorded < events THEN 'lost'
               WHEN recorded > events THEN 'doubled'
               ELSE 'confirmed' END AS verdict
FROM counts
WHERE category IN ('Verified Order', 'Verified Order Testing') AND label IS NOT NULL
