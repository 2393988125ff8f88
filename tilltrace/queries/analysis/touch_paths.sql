SELECT site, array_to_string(sources, '>') AS path, count(*) AS customers,
       count(*) FILTER (bought) AS buyers, buyers / customers AS order_rate
FROM customer_journeys
GROUP BY site, sources
