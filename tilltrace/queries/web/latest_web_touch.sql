SELECT site, phone,
       first(t.cid ORDER BY t.date DESC, t.cid DESC) FILTER (t.cid IS NOT NULL) AS cid,
       max(t.date) AS date,
       first(t.unique_events ORDER BY t.date DESC, t.cid DESC NULLS LAST, t.unique_events DESC)
           AS unique_events
FROM lookback_touches t
WHERE phone IS NOT NULL
GROUP BY site, phone
