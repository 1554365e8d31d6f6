SELECT date_trunc('hour', order_date) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders, max(load_ts) AS last_load_ts
FROM staged_orders
WHERE order_date IS NOT NULL
GROUP BY window_start
