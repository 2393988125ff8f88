SELECT o.date, doc, site, phone,
       offers['request'] AS cid_request, offers['contact'] AS cid_contact,
       offers['chat'] AS cid_chat, offers['communication'] AS cid_communication, cid
FROM eligible_orders o
LEFT JOIN best_touches USING (site, phone)
LEFT JOIN (
    SELECT site, phone, map_from_entries(list((source, cid))) AS offers
    FROM newest_touches GROUP BY ALL
) USING (site, phone)
