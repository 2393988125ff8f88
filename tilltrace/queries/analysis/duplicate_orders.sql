SELECT site, doc, count(*) AS postings, count(DISTINCT value) AS distinct_values,
       first(value ORDER BY loaded_at DESC, value DESC) AS current_value,
       try_cast(sum(value) - current_value AS BIGINT) AS surplus_value
FROM eligible_orders
WHERE doc IS NOT NULL
GROUP BY site, doc
HAVING count(*) >= 2
