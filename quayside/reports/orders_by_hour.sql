SELECT hour(order_date)::INTEGER AS hour_of_day, count(*) AS orders
FROM staged_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
ORDER BY hour_of_day
