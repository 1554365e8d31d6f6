SELECT order_id, user_name, order_date,
       coalesce(item_count, 0) AS item_count,
       coalesce(seller_count, 0) AS seller_count,
       coalesce(goods, 0)::DECIMAL(24, 2) AS goods_total,
       coalesce(shipping, 0)::DECIMAL(24, 2) AS shipping_total,
       coalesce(payment_count, 0) AS payment_count,
       coalesce(paid, 0)::DECIMAL(24, 2) AS paid_total,
       coalesce(feedback_count, 0) AS feedback_count,
       last_score
FROM staged_orders
LEFT JOIN (
    SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
           sum(price_money) AS goods, sum(shipping_cost_money) AS shipping
    FROM staged_order_items GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payment_count, sum(payment_value_money) AS paid
    FROM staged_payments GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS feedback_count,
           first(feedback_score ORDER BY feedback_answer_date DESC NULLS LAST, feedback_id DESC)
               FILTER (feedback_score IS NOT NULL) AS last_score
    FROM staged_feedback GROUP BY order_id
) USING (order_id)
