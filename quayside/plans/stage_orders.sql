SELECT row_id, destination,
       order_id, user_name, order_status, order_date, order_approved_date, pickup_date,
       delivered_date, estimated_time_delivery,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_orders
