SELECT tracker, time_bucket(INTERVAL 5 MINUTE, sent_at) AS slot_start, count(*) AS attempts,
       count(*) FILTER (NOT ok) AS failures, 2 * failures > attempts AS failing
FROM logged_attempts
GROUP BY tracker, slot_start
