SELECT *, CASE WHEN requests = 0 THEN 'missing' WHEN served = 0 THEN 'failed'
               WHEN served = requests THEN 'complete' ELSE 'partial' END AS coverage
FROM (
    SELECT w.site, w.view_id, w.ago_end + 4 AS ago_start, w.ago_end,
           DATE '2024-01-30' - (w.ago_end + 4) AS start_date,
           DATE '2024-01-30' - w.ago_end AS end_date,
           count(DISTINCT request_id) AS requests,
           count(DISTINCT request_id) FILTER (http_status = 200 AND attempt BETWEEN 1 AND 10)
               AS served
    FROM (SELECT site, view_id, unnest(range(0, 45, 5))::INT AS ago_end FROM sites) w
    LEFT JOIN report_responses r
        ON r.view_id = w.view_id AND r.as_of = DATE '2024-01-30'
        AND r.ago_end = w.ago_end AND r.ago_start = w.ago_end + 4
    GROUP BY w.site, w.view_id, w.ago_end
)
