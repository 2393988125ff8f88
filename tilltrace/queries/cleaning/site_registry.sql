SELECT site, view_id, tracker,
       (SELECT count(*) FROM all_orders o WHERE o.site = s.site) AS orders,
       (SELECT count(*) FROM all_touches t WHERE t.site = s.site) AS touches
FROM sites s
