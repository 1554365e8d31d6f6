SELECT order_id,
       (row_number() OVER (PARTITION BY order_id ORDER BY load_ts, row_id))::INTEGER AS change_no,
       from_status, to_status, row_id, load_ts
FROM (
    SELECT *, lower(order_status) AS to_status,
           lag(to_status) OVER (PARTITION BY order_id ORDER BY load_ts, row_id) AS from_status
    FROM cells_orders
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
)
WHERE from_status IS DISTINCT FROM to_status
