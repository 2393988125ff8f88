SELECT view_id, as_of,
       count(*) FILTER (kind = 'answer') AS answers,
       count(*) FILTER (kind = 'body') AS served,
       count(*) FILTER (kind = 'body' AND bad) AS bad_bodies,
       count(*) FILTER (kind = 'report' AND bad) AS bad_reports,
       count(*) FILTER (kind = 'row' AND bad) AS bad_rows,
       count(*) FILTER (kind = 'row' AND NOT bad) AS good_rows
FROM (
    SELECT view_id, as_of, 'answer' AS kind, false AS bad
    FROM (SELECT DISTINCT * FROM report_responses)
    UNION ALL SELECT view_id, as_of, 'body', body IS NULL FROM ok_answers
    UNION ALL SELECT view_id, as_of, 'report', NOT has_header FROM answer_reports
    UNION ALL SELECT view_id, as_of, 'row', fault IS NOT NULL FROM answer_rows
)
GROUP BY view_id, as_of
