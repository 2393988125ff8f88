WITH used AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM report_responses WHERE attempt BETWEEN 1 AND 10)
    QUALIFY attempt <= coalesce(
        min(attempt) FILTER (http_status = 200) OVER (PARTITION BY request_id), 10
    )
)
SELECT request_id, view_id, as_of, ago_start, ago_end,
       count(*) OVER (PARTITION BY request_id)::INT AS attempts, http_status,
       CASE WHEN http_status = 200 THEN 'served' ELSE 'exhausted' END AS outcome,
       CASE WHEN http_status = 200 THEN body END AS body
FROM used
QUALIFY attempt = max(attempt) OVER (PARTITION BY request_id)
