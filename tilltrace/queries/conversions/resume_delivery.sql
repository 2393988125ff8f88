SELECT e.*, count(a.sent_at) AS earlier_attempts, r.status_code, r.error
FROM outbox_events e
JOIN receiver_answers r ON r.answered IS NOT DISTINCT FROM e.label
LEFT JOIN logged_attempts a
    ON a.run_date = e.run_date AND a.tracker = e.tracker AND a.category = e.category
    AND a.label IS NOT DISTINCT FROM e.label AND a.occurrence = e.occurrence
GROUP BY ALL
HAVING count(*) FILTER (a.ok) = 0
