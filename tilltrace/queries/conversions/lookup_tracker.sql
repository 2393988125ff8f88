SELECT date, doc, site, tracker FROM all_orders LEFT JOIN sites USING (site)
