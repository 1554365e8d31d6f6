SELECT date_trunc('month', order_date)::DATE AS order_month, leg, count(*) AS orders,
       sum(epoch(ended - began)) / count(*) / 3600 AS avg_hours,
       100 * count_if(ended > began + INTERVAL 1 DAY) / count(*) AS pct_over_a_day
FROM (
    SELECT order_date, unnest(['approval', 'handling', 'transit']) AS leg,
           unnest([order_date, order_approved_date, pickup_date]) AS began,
           unnest([order_approved_date, pickup_date, delivered_date]) AS ended
    FROM staged_orders
)
WHERE order_date IS NOT NULL AND ended >= began
GROUP BY ALL
