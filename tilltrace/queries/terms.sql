-- Every order, cleaned. Here and below, timestamps are UTC wall-clock times.
all_orders AS (
    SELECT timezone('UTC', date) AS date,
           timezone('UTC', o.date)::DATE AS order_day,
           doc,
           split_part(split_part(o.site, ' ', 1), '_', 1) AS site,
           right(regexp_replace(o.phone, '[^0-9]', '', 'g'), 10) AS phone,
           amount,
           CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS finite_amount,
           coalesce(try_cast(round_even(amount, 0) AS BIGINT), 0) AS value,
           timezone('UTC', loaded_at) AS loaded_at,
           o.site AS raw_site,
           o.phone AS raw_phone
    FROM offline_orders o
),

-- Orders with a date, a key and a registered site.
eligible_orders AS (
    SELECT o.*, s.tracker
    FROM all_orders o JOIN sites s USING (site)
    WHERE date IS NOT NULL AND phone <> ''
),

-- The four touch sources in one table.
raw_touches AS (
    SELECT source, priority, timezone('UTC', date) AS date, phone, site, cid,
           timezone('UTC', loaded_at) AS loaded_at
    FROM (
        SELECT 'request' AS source, 1 AS priority, date, phone, site, cid, loaded_at
        FROM request_touches
        UNION ALL SELECT 'contact', 2, date, phone, site, cid, loaded_at FROM contact_touches
        UNION ALL SELECT 'chat', 3, date, phone, site, ga_cid, loaded_at FROM chat_touches
        UNION ALL
        SELECT 'communication', 4, date, phone, site, cid, loaded_at FROM communication_touches
    )
),

-- Every touch, cleaned, with the first reason why it is not valid.
all_touches AS (
    SELECT source, priority, date,
           split_part(split_part(t.site, ' ', 1), '_', 1) AS site,
           right(regexp_replace(t.phone, '[^0-9]', '', 'g'), 10) AS phone,
           cid, loaded_at, t.site AS raw_site, t.phone AS raw_phone,
           CASE WHEN t.phone IS NULL OR length(t.phone) < 6 THEN 'short_phone'
                WHEN cid IS NULL OR cid IN ('0', '', 'cidTest') THEN 'bad_id'
                WHEN t.site IS NULL OR NOT regexp_matches(t.phone, '[0-9]') THEN 'no_key'
                ELSE 'ok' END AS status
    FROM raw_touches t
),

-- Valid touches; `standing` is 1 for the best of a key.
valid_touches AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY site, phone ORDER BY priority, date DESC NULLS LAST, cid DESC
    ) AS standing
    FROM all_touches
    WHERE status = 'ok'
),

-- The best touch of each key.
best_touches AS (
    SELECT DISTINCT site, phone, cid, source, date FROM valid_touches WHERE standing = 1
),

-- The newest touch of each key in each source.
newest_touches AS (
    SELECT source, priority, site, phone, first(cid ORDER BY standing) AS cid, max(date) AS date,
           count(*) AS touches
    FROM valid_touches
    GROUP BY ALL
),

-- Hits of order forms on registered views.
form_hits AS (
    SELECT e.*, s.site, right(regexp_replace(label, '[^0-9]', '', 'g'), 10) AS phone
    FROM web_events e JOIN sites s USING (view_id)
    WHERE category = 'Order'
),

-- Web touches of all days, from raw hits.
hit_touches AS (
    SELECT site, phone, client_id AS cid, event_date AS date,
           count(DISTINCT session_id) AS unique_events
    FROM form_hits
    GROUP BY site, phone, client_id, label, event_date
),

-- Those in the lookback of the run day.
lookback_touches AS (
    SELECT * FROM hit_touches WHERE date BETWEEN DATE '2024-01-30' - 44 AND DATE '2024-01-30'
),

-- The run day's orders with both ids.
day_attribution AS (
    SELECT site, doc, phone, amount, b.cid AS cid_warehouse, w.cid AS cid_web,
           coalesce(w.exist, 'left_only') AS exist, coalesce(b.cid, w.cid) AS cid
    FROM eligible_orders
    LEFT JOIN best_touches b USING (site, phone)
    LEFT JOIN (
        SELECT site, phone, 'both' AS exist,
               first(cid ORDER BY date DESC, cid DESC) FILTER (cid IS NOT NULL) AS cid
        FROM lookback_touches
        GROUP BY site, phone
    ) w USING (site, phone)
    WHERE order_day = DATE '2024-01-30'
),

-- The orders of all days, each with its own lookback.
full_attribution AS (
    SELECT o.*, c.cid, coalesce(c.source, 'none') AS source, coalesce(c.sources, 0) AS sources
    FROM eligible_orders o
    LEFT JOIN (
        WITH days AS (SELECT DISTINCT site, phone, order_day FROM eligible_orders)
        SELECT site, phone, order_day,
               first(cid ORDER BY priority, date DESC NULLS LAST, cid DESC) AS cid,
               first(source ORDER BY priority) AS source,
               count(DISTINCT source) AS sources
        FROM (
            SELECT days.*, source, priority, date, cid
            FROM days JOIN newest_touches USING (site, phone)
            UNION ALL
            SELECT days.*, 'web', 5, event_date, client_id
            FROM days JOIN form_hits USING (site, phone)
            WHERE client_id IS NOT NULL AND order_day - event_date BETWEEN 0 AND 44
        )
        GROUP BY site, phone, order_day
    ) c USING (site, phone, order_day)
),

-- The outbox of all days.
outbox_events AS (
    SELECT order_day AS run_date, tracker, cid, 'Verified Order' AS category, cid AS action,
           doc AS label, value,
           row_number() OVER (
               PARTITION BY order_day, tracker, doc ORDER BY value, cid
           )::INT AS occurrence
    FROM full_attribution
    WHERE cid IS NOT NULL
),

-- How the unreliable stand-in answers each label.
receiver_answers AS (
    SELECT DISTINCT doc AS answered,
           CASE WHEN doc LIKE '%00' THEN 500 WHEN doc LIKE '%01' THEN 429
                WHEN doc LIKE '%02' THEN 204 WHEN doc IS NOT NULL THEN 200 END AS status_code,
           CASE WHEN doc IS NULL THEN 'ValueError: an event needs a label' END AS error
    FROM offline_orders
),

-- The delivery log without copies.
logged_attempts AS (
    SELECT * REPLACE (timezone('UTC', sent_at) AS sent_at),
           status_code IS NOT DISTINCT FROM 200 AS ok
    FROM (SELECT DISTINCT * FROM delivery_log)
),

-- Each customer's sources up to the first order, with adjacent repeats once.
customer_journeys AS (
    SELECT site, phone, list(source ORDER BY date, priority) AS sources, bool_or(bought) AS bought
    FROM (
        SELECT site, phone, source, date, priority, first_order IS NOT NULL AS bought
        FROM valid_touches
        JOIN sites USING (site)
        LEFT JOIN (
            SELECT site, phone, min(date) AS first_order FROM eligible_orders GROUP BY ALL
        ) USING (site, phone)
        WHERE date <= coalesce(first_order, date)
        QUALIFY source IS DISTINCT FROM
            lag(source) OVER (PARTITION BY site, phone ORDER BY date, priority)
    )
    GROUP BY site, phone
),

-- Answers with status 200, once each; `chosen` marks the one that a request is read from.
ok_answers AS (
    SELECT request_id, attempt, view_id, as_of, ago_start,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' AND list_has_all(['VARCHAR'], flatten([
                   json_type(body, '$.reports[*].columnHeader.dimensions[*]'),
                   json_type(body, '$.reports[*].data.rows[*].dimensions[*]'),
                   json_type(body, '$.reports[*].data.rows[*].metrics[*].values[*]')
               ])) THEN body::JSON END
           END AS body,
           attempt IS NOT DISTINCT FROM min(attempt) FILTER (attempt BETWEEN 1 AND 10)
               OVER (PARTITION BY request_id) AS chosen
    FROM (SELECT DISTINCT * FROM report_responses WHERE http_status = 200)
),

-- The reports in those answers.
answer_reports AS (
    SELECT * EXCLUDE (report),
           json_type(report, '$.columnHeader.dimensions') IS NOT DISTINCT FROM 'ARRAY'
               AS has_header,
           list_concat(
               json_extract_string(report, '$.columnHeader.dimensions[*]'),
               list_transform(
                   json_extract(report, '$.columnHeader.metricHeader.metricHeaderEntries[*]'),
                   lambda entry: coalesce(json_extract_string(entry, '$.name'), '')
               )
           ) AS raw_names,
           json_extract(report, '$.data.rows[*]') AS lines
    FROM (
        SELECT * EXCLUDE (body),
               unnest(json_extract(body, '$.reports[*]')) AS report,
               (generate_subscripts(json_extract(body, '$.reports[*]'), 1) - 1)::INT AS report_no
        FROM ok_answers
    )
),

-- The rows of the reports that have a header, with their cells and any fault.
answer_rows AS (
    SELECT * EXCLUDE (line),
           list_transform(raw_names, lambda name: regexp_replace(name, '^ga:', '')) AS names,
           list_concat(
               json_extract_string(line, '$.dimensions[*]'),
               json_extract_string(line, '$.metrics[*].values[*]')
           ) AS cells,
           CASE WHEN list_bool_or(list_transform(
                    json_extract(line, '$.metrics[*]'),
                    lambda metric: json_type(metric, '$.values') IS DISTINCT FROM 'ARRAY'
                )) THEN 'no_values'
                WHEN len(cells) < len(raw_names) THEN 'short_row' END AS fault
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line,
               (generate_subscripts(lines, 1) - 1)::INT AS row_no
        FROM answer_reports
        WHERE has_header
    )
),

-- The good rows of the chosen answers, with the last cell of each usual name.
wide_rows AS (
    SELECT view_id, as_of, ago_start,
           backwards[list_position(list_reverse(names), 'clientId')] AS client_id,
           backwards[list_position(list_reverse(names), 'eventLabel')] AS event_label,
           backwards[list_position(list_reverse(names), 'date')] AS date,
           backwards[list_position(list_reverse(names), 'deviceCategory')] AS device_category,
           backwards[list_position(list_reverse(names), 'uniqueEvents')] AS unique_events,
           backwards[list_position(list_reverse(names), 'totalEvents')] AS total_events
    FROM (SELECT *, list_reverse(cells[:len(names)]) AS backwards FROM answer_rows)
    WHERE chosen AND fault IS NULL
),

-- Web touches of the run day's pull.
pulled_touches AS (
    SELECT site, right(regexp_replace(event_label, '[^0-9]', '', 'g'), 10) AS phone,
           client_id AS cid,
           CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date NOT LIKE '0000%'
                THEN try_strptime(date, '%Y%m%d')::DATE END AS date,
           CASE WHEN regexp_full_match(unique_events, '\s*[+-]?[0-9]+\s*')
                THEN try_cast(unique_events AS BIGINT) END AS unique_events
    FROM wide_rows JOIN sites USING (view_id)
    WHERE as_of = DATE '2024-01-30' AND ago_start <= 44
)
