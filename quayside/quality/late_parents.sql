WITH pointers (dataset, column_name, id, load_ts, parent_ts) AS (
    SELECT 'orders', 'user_name', user_name, child.load_ts, parent.load_ts
    FROM staged_orders child LEFT JOIN staged_users parent USING (user_name)
    UNION ALL
    SELECT 'order_items', 'order_id', order_id, child.load_ts, parent.load_ts
    FROM staged_order_items child LEFT JOIN staged_orders parent USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', product_id, child.load_ts, parent.load_ts
    FROM staged_order_items child LEFT JOIN staged_products parent USING (product_id)
    UNION ALL
    SELECT 'order_items', 'seller_id', seller_id, child.load_ts, parent.load_ts
    FROM staged_order_items child LEFT JOIN staged_sellers parent USING (seller_id)
    UNION ALL
    SELECT 'payments', 'order_id', order_id, child.load_ts, parent.load_ts
    FROM staged_payments child LEFT JOIN staged_orders parent USING (order_id)
    UNION ALL
    SELECT 'feedback', 'order_id', order_id, child.load_ts, parent.load_ts
    FROM staged_feedback child LEFT JOIN staged_orders parent USING (order_id)
)
SELECT dataset, column_name, load_ts, count(*) AS child_rows,
       count(*) FILTER (parent_ts <= load_ts) AS parent_on_time,
       count(*) FILTER (parent_ts > load_ts) AS parent_late,
       count(*) FILTER (parent_ts IS NULL) AS parent_missing,
       greatest(max(parent_ts::DATE - load_ts::DATE), 0)::INTEGER AS longest_wait_days
FROM pointers
WHERE id IS NOT NULL
GROUP BY dataset, column_name, load_ts
