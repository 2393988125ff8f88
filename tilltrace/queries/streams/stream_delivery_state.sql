SELECT run_date, category, tracker, label, occurrence, count(*) AS attempts,
       count(*) FILTER (ok) AS accepted, min(sent_at) FILTER (ok) AS delivered_at,
       max(sent_at) AS last_attempt_at,
       CASE accepted WHEN 0 THEN 'pending' WHEN 1 THEN 'delivered' ELSE 'doubled' END AS state
FROM logged_attempts
GROUP BY run_date, category, tracker, label, occurrence
