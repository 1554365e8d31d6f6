SELECT ['month_category', 'month', 'category', 'total'][grouping(order_month, product_category) + 1]
           AS grain,
       order_month, product_category,
       count(*) AS item_count,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(price_money), 0)::DECIMAL(24, 2) AS revenue,
       coalesce(sum(shipping_cost_money), 0)::DECIMAL(24, 2) AS shipping
FROM staged_order_items
LEFT JOIN (SELECT order_id, date_trunc('month', order_date)::DATE AS order_month FROM staged_orders)
    USING (order_id)
LEFT JOIN staged_products USING (product_id)
GROUP BY CUBE (order_month, product_category)
