SELECT site, phone, cid, source, date, previous_cid,
       CASE WHEN previous_cid IS NULL THEN 'inserted' WHEN previous_cid <> cid THEN 'updated'
            ELSE 'kept' END AS change
FROM best_touches
LEFT JOIN (
    SELECT site, phone, first(cid ORDER BY standing) AS previous_cid
    FROM valid_touches
    WHERE loaded_at < TIMESTAMP '2024-01-30'
    GROUP BY site, phone
) USING (site, phone)
