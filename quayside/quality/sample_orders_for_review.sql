SELECT order_id, user_name, order_status, order_date, order_approved_date, pickup_date,
       delivered_date, estimated_time_delivery, md5_hash, load_ts AS dv_load_timestamp,
       count(*) OVER stratum AS group_rows
FROM staged_orders
WINDOW stratum AS (PARTITION BY load_ts, order_status)
QUALIFY row_number() OVER (stratum ORDER BY md5(order_id), order_id) <= 10
