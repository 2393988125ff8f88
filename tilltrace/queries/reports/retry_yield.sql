SELECT as_of, allowed_attempts, count(*) AS requests, count(*) FILTER (is_served) AS served,
       sum(calls)::BIGINT AS calls
FROM (
    SELECT as_of, allowed_attempts,
           bool_or(http_status = 200 AND attempt <= allowed_attempts) AS is_served,
           least(allowed_attempts, coalesce(min(attempt) FILTER (http_status = 200), max(attempt)))
               AS calls
    FROM (SELECT *, unnest(range(1, 11))::INT AS allowed_attempts FROM report_responses)
    WHERE attempt BETWEEN 1 AND 10
    GROUP BY request_id, as_of, allowed_attempts
)
GROUP BY as_of, allowed_attempts
