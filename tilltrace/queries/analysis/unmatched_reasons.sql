SELECT date, doc, site, phone,
       CASE WHEN EXISTS (FROM all_touches t WHERE t.site = o.site AND t.phone = o.phone)
                THEN 'invalid_touch'
            WHEN EXISTS (FROM form_hits f WHERE f.site = o.site AND f.phone = o.phone)
                THEN 'unusable_web_event'
            WHEN EXISTS (FROM valid_touches t WHERE t.site <> o.site AND t.phone = o.phone)
                THEN 'other_site'
            WHEN length(phone) < 10 THEN 'short_phone'
            ELSE 'never_seen' END AS reason
FROM full_attribution o
WHERE cid IS NULL
