SELECT source, loaded_at::DATE AS load_day, count(*) AS touches,
       count(*) FILTER (status = 'short_phone') AS short_phone,
       count(*) FILTER (status = 'bad_id') AS bad_id,
       count(*) FILTER (status = 'no_key') AS no_key,
       count(*) FILTER (status = 'ok') AS usable,
       count(*) FILTER (date IS NULL) AS undated,
       count(*) FILTER (loaded_at > date + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (arrival > 1) AS repeated
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source, date, raw_phone, raw_site, cid ORDER BY loaded_at
    ) AS arrival
    FROM all_touches
)
GROUP BY ALL
