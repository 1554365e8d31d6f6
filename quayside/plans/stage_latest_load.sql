SELECT row_id, destination, order_id, order_item_id, md5_hash, load_ts AS dv_load_timestamp
FROM routed_order_items
WHERE load_ts = (SELECT max(load_ts) FROM raw_order_items)
