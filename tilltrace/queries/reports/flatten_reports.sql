SELECT request_id, report_no, row_no, names[place] AS name, cells[place] AS cell
FROM (SELECT *, generate_subscripts(names, 1) AS place FROM answer_rows)
WHERE chosen AND fault IS NULL
QUALIFY place = max(place) OVER (PARTITION BY request_id, report_no, row_no, name)
