SELECT customer_state,
       round(100 * sum(delivered_date::DATE - order_date::DATE) / count(*)) / 100 AS avg_ship_days,
       round(100 * sum(delivered_date::DATE - estimated_time_delivery::DATE) / count(*)) / 100
           AS avg_actual_minus_est_days,
       round(10000 * count_if(delivered_date > estimated_time_delivery) / count(*)) / 100
           AS pct_late
FROM staged_orders JOIN staged_users USING (user_name)
WHERE order_date IS NOT NULL AND delivered_date IS NOT NULL AND estimated_time_delivery IS NOT NULL
GROUP BY customer_state
ORDER BY avg_actual_minus_est_days DESC, customer_state NULLS FIRST
