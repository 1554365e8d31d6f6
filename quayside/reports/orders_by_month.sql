SELECT month(order_date)::INTEGER AS month_num, strftime(order_date, '%b') AS month_name,
       count(*) AS orders
FROM staged_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
ORDER BY month_num
