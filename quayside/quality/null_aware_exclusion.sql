SELECT feedback_id, order_id,
       order_id NOT IN (SELECT order_id FROM staged_orders) AS not_in_staged,
       order_id NOT IN (SELECT order_id FROM typed_orders) AS not_in_received
FROM staged_feedback
