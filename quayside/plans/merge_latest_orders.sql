SELECT order_id, user_name, order_status, order_date, order_approved_date, pickup_date,
       delivered_date, estimated_time_delivery, md5_hash, load_ts AS dv_load_timestamp,
       min(load_ts) OVER (PARTITION BY order_id) AS first_load_ts
FROM typed_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_ts DESC, row_id DESC) = 1
