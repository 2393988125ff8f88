SELECT view_id, client_id, event_label, date,
       first(events ORDER BY as_of DESC, events DESC NULLS LAST) AS unique_events,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM (
    SELECT *, CASE WHEN regexp_full_match(unique_events, '\s*[+-]?[0-9]+\s*')
                   THEN try_cast(unique_events AS BIGINT) END AS events
    FROM wide_rows
)
GROUP BY view_id, client_id, event_label, date
