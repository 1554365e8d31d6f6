WITH cohorts AS (
    SELECT user_name, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM staged_orders
    WHERE user_name IS NOT NULL
    GROUP BY user_name
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT user_name) AS buyers, count(*) AS orders,
       100 * count(DISTINCT user_name) / any_value(cohort_size) AS retention_pct
FROM staged_orders JOIN cohorts USING (user_name)
WHERE order_date IS NOT NULL
GROUP BY ALL
