WITH shipped AS (
    SELECT DISTINCT seller_state, customer_state, order_id,
           (delivered_date::DATE - order_date::DATE)::INTEGER AS ship_days,
           delivered_date > estimated_time_delivery AS is_late
    FROM staged_order_items
    JOIN staged_sellers USING (seller_id)
    JOIN staged_orders USING (order_id)
    JOIN staged_users USING (user_name)
)
SELECT seller_state, customer_state, count(*) AS orders, sum(ship_days) / count(*) AS avg_ship_days,
       list(ship_days ORDER BY ship_days)[(count(*) + 1) // 2] AS median_ship_days,
       list(ship_days ORDER BY ship_days)[(9 * count(*) + 9) // 10] AS p90_ship_days,
       100 * count_if(is_late) / count(*) AS pct_late
FROM shipped
WHERE COLUMNS(*) IS NOT NULL
GROUP BY seller_state, customer_state
