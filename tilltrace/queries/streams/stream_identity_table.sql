SELECT site, phone, cid, source, date, touches
FROM best_touches
JOIN (SELECT site, phone, count(*) AS touches FROM valid_touches GROUP BY ALL) USING (site, phone)
