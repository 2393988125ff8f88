WITH postings AS (
    SELECT tracker, doc AS label, order_day AS run_date, cid, value,
           row_number() OVER (
               PARTITION BY tracker, doc, order_day ORDER BY cid IS NULL, value
           ) AS occurrence,
           row_number() OVER (
               PARTITION BY tracker, doc ORDER BY loaded_at DESC, value DESC, cid DESC NULLS LAST
           ) = 1 AS stands
    FROM full_attribution
),
reported AS (
    SELECT tracker, category, label, count(*) AS deliveries,
           CASE WHEN bool_and(value IS NOT NULL) THEN sum(value) END AS reported_value
    FROM logged_attempts LEFT JOIN postings USING (run_date, tracker, label, occurrence)
    WHERE ok AND label IS NOT NULL
    GROUP BY ALL
)
SELECT tracker, category, label, cid, deliveries, value AS current_value,
       try_cast(value - reported_value AS BIGINT) AS adjustment
FROM reported LEFT JOIN (FROM postings WHERE stands) USING (tracker, label)
WHERE deliveries > 1 OR reported_value <> value
