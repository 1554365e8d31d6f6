SELECT order_id, order_item_id, product_id, seller_id, price, shipping_cost,
       user_name, order_status, order_date, delivered_date, estimated_time_delivery,
       date_trunc('month', order_date)::DATE AS order_month,
       customer_state, seller_state, product_category
FROM staged_order_items
LEFT JOIN staged_orders USING (order_id)
LEFT JOIN staged_users USING (user_name)
LEFT JOIN staged_sellers USING (seller_id)
LEFT JOIN staged_products USING (product_id)
