WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY site, source, cohort_week) AS cohort_size
    FROM (
        SELECT site, phone, first(source ORDER BY order_day) AS source, min(order_day) AS joined,
               date_trunc('week', min(order_day))::DATE AS cohort_week
        FROM full_attribution
        GROUP BY site, phone
    )
),
weekly AS (
    SELECT site, source, cohort_week, ((order_day - joined) // 7)::INT AS age_weeks, cohort_size,
           count(DISTINCT phone) AS customers, count(*) AS orders, sum(finite_amount) AS revenue
    FROM eligible_orders JOIN members USING (site, phone)
    GROUP BY ALL
)
SELECT * EXCLUDE (cohort_size), customers / cohort_size AS retention,
       sum(revenue) OVER (PARTITION BY site, source, cohort_week ORDER BY age_weeks) / cohort_size
           AS lifetime_value
FROM weekly
