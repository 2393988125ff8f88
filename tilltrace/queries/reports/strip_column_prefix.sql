SELECT request_id, report_no, row_no,
       texts[list_position(headers, 'clientId')] AS clientId,
       texts[list_position(headers, 'eventLabel')] AS eventLabel,
       texts[list_position(headers, 'date')] AS date,
       texts[list_position(headers, 'deviceCategory')] AS deviceCategory,
       texts[list_position(headers, 'uniqueEvents')] AS uniqueEvents,
       texts[list_position(headers, 'totalEvents')] AS totalEvents
FROM (
    SELECT *, list_reverse(names) AS headers, list_reverse(cells[:len(names)]) AS texts
    FROM answer_rows
)
WHERE chosen AND fault IS NULL
