SELECT run_date, category, status_code, count(*) AS attempts,
       count(DISTINCT (tracker, label, occurrence)) AS events,
       count(DISTINCT (tracker, label, occurrence)) FILTER (NOT delivered) AS undelivered
FROM (
    SELECT *, bool_or(ok) OVER (
        PARTITION BY run_date, category, tracker, label, occurrence
    ) AS delivered
    FROM logged_attempts
)
WHERE NOT ok
GROUP BY run_date, category, status_code
