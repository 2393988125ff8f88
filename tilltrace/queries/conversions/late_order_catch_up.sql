SELECT order_day AS run_date, (loaded_at::DATE - order_day)::INT AS days_late, tracker,
       doc AS label, cid, value
FROM full_attribution
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY date, doc, raw_phone, raw_site, amount)
    AND days_late > 0 AND cid IS NOT NULL
