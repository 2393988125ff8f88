SELECT DISTINCT request_id, view_id, as_of, ago_start, ago_end,
       as_of - ago_start AS start_date, as_of - ago_end AS end_date
FROM report_responses
