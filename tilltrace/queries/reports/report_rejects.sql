SELECT request_id, view_id, NULL::INT AS report_no, NULL::INT AS row_no, 'bad_body' AS reason
FROM ok_answers WHERE chosen AND body IS NULL
UNION ALL
SELECT request_id, view_id, report_no, NULL, 'bad_header'
FROM answer_reports WHERE chosen AND NOT has_header
UNION ALL
SELECT request_id, view_id, report_no, row_no, fault
FROM answer_rows WHERE chosen AND fault IS NOT NULL
