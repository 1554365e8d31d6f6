WITH scores AS (
    SELECT seller_id, avg(feedback_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM staged_order_items)
    JOIN staged_feedback USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, seller_state,
       count(order_item_id) AS item_count,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(price_money), 0)::DECIMAL(24, 2) AS revenue,
       count(*) FILTER (pickup_date > pickup_limit_date) AS late_pickups,
       count(DISTINCT order_id) FILTER (delivered_date > estimated_time_delivery) AS late_orders,
       avg_score
FROM staged_sellers
LEFT JOIN staged_order_items USING (seller_id)
LEFT JOIN staged_orders USING (order_id)
LEFT JOIN scores USING (seller_id)
GROUP BY ALL
