WITH latest AS (
    SELECT max(load_ts) AS load_ts
    FROM (SELECT load_ts FROM raw_order_items UNION SELECT load_ts FROM raw_orders
          UNION SELECT load_ts FROM raw_users UNION SELECT load_ts FROM raw_sellers
          UNION SELECT load_ts FROM raw_products)
), old_fact AS (
    SELECT order_id, order_item_id, price, shipping_cost, user_name, order_date,
           customer_state, seller_state, product_category
    FROM (FROM staged_order_items WHERE load_ts < (FROM latest))
    LEFT JOIN (FROM staged_orders WHERE load_ts < (FROM latest)) USING (order_id)
    LEFT JOIN (FROM staged_users WHERE load_ts < (FROM latest)) USING (user_name)
    LEFT JOIN (FROM staged_sellers WHERE load_ts < (FROM latest)) USING (seller_id)
    LEFT JOIN (FROM staged_products WHERE load_ts < (FROM latest)) USING (product_id)
), new_fact AS (
    SELECT order_id, order_item_id, price, shipping_cost, user_name, order_date,
           customer_state, seller_state, product_category
    FROM staged_order_items
    LEFT JOIN staged_orders USING (order_id)
    LEFT JOIN staged_users USING (user_name)
    LEFT JOIN staged_sellers USING (seller_id)
    LEFT JOIN staged_products USING (product_id)
)
SELECT changed.*, if(old_fact.order_id IS NULL, 'insert', 'update') AS change_type
FROM (FROM new_fact EXCEPT FROM old_fact) changed
LEFT JOIN old_fact USING (order_id, order_item_id)
