SELECT request_id, attempt, view_id, site, as_of, ago_start, ago_end, http_status, body AS error,
       served_at IS NOT NULL AS recovered
FROM (
    SELECT *, min(attempt) FILTER (http_status = 200) OVER (PARTITION BY request_id) AS served_at
    FROM (SELECT DISTINCT * FROM report_responses WHERE attempt BETWEEN 1 AND 10)
)
LEFT JOIN sites USING (view_id)
WHERE attempt < served_at OR served_at IS NULL
