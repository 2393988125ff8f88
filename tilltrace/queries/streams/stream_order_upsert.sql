SELECT site, doc, date, phone, amount, loaded_at, count(*) OVER (PARTITION BY site, doc) AS postings
FROM eligible_orders
WHERE doc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, doc ORDER BY loaded_at DESC, date DESC, phone DESC, amount DESC NULLS LAST
) = 1
