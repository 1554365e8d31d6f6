SELECT product_category,
       (row_number() OVER (category ORDER BY revenue DESC, product_id))::INTEGER AS rank_no,
       product_id, units, revenue,
       (sum(revenue) OVER category)::DECIMAL(24, 2) AS category_revenue
FROM (
    SELECT product_category, product_id, count(*) AS units,
           coalesce(sum(price_money), 0)::DECIMAL(24, 2) AS revenue
    FROM staged_order_items JOIN staged_products USING (product_id)
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY product_category)
QUALIFY rank_no <= 10
