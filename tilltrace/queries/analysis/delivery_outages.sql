WITH in_bad_slots AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, sent_at) AS slot
    FROM logged_attempts
    QUALIFY avg((NOT ok)::INT) OVER (PARTITION BY slot) > 0.5
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS attempts,
       count(*) FILTER (NOT ok) AS failures, count(DISTINCT tracker) FILTER (NOT ok) AS trackers
FROM (SELECT *, epoch(slot) - 300 * dense_rank() OVER (ORDER BY slot) AS island FROM in_bad_slots)
GROUP BY island
HAVING failures >= 3
