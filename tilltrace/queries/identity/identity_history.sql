WITH held AS (
    SELECT DISTINCT site, phone, loaded_at,
           arg_min(cid, standing) OVER (PARTITION BY site, phone ORDER BY loaded_at) AS cid
    FROM valid_touches
), starts AS (
    SELECT * FROM held
    QUALIFY cid IS DISTINCT FROM lag(cid) OVER (PARTITION BY site, phone ORDER BY loaded_at)
)
SELECT site, phone, (row_number() OVER in_turn)::INT AS version, cid, loaded_at AS valid_from,
       lead(loaded_at) OVER in_turn AS valid_to
FROM starts
WINDOW in_turn AS (PARTITION BY site, phone ORDER BY loaded_at)
