-- Follows the probability mass step by step, until what is left cannot matter.
WITH RECURSIVE moves AS (
    SELECT site, origin, target,
           count(*) / sum(count(*)) OVER (PARTITION BY site, origin) AS chance
    FROM (
        SELECT site, unnest(['start'] || sources) AS origin,
               unnest(sources || [if(bought, 'order', 'lost')]) AS target
        FROM customer_journeys
    )
    GROUP BY site, origin, target
), walk AS (
    SELECT DISTINCT site, origin AS removed, 'start' AS stage, 1::DOUBLE AS mass FROM moves
    UNION ALL
    SELECT w.site, removed, target, sum(mass * chance)
    FROM walk w JOIN moves m ON m.site = w.site AND m.origin = w.stage
    WHERE target <> removed AND mass > 1e-15
    GROUP BY w.site, removed, target
), chances AS (
    SELECT site, removed, sum(if(stage = 'order', mass, 0)) AS chance FROM walk GROUP BY ALL
)
SELECT site, part.removed AS source, whole.chance AS p_order, part.chance AS p_without,
       1 - part.chance / nullif(whole.chance, 0) AS removal_effect
FROM chances whole JOIN chances part USING (site)
WHERE whole.removed = 'start' AND part.removed <> 'start'
