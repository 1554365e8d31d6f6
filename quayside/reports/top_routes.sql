SELECT seller_state || '→' || customer_state AS route, count(DISTINCT order_id) AS orders
FROM staged_order_items
JOIN staged_sellers USING (seller_id)
JOIN staged_orders USING (order_id)
JOIN staged_users USING (user_name)
GROUP BY route
ORDER BY orders DESC, route NULLS FIRST
LIMIT 15
