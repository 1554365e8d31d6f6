SELECT destination AS layer, row_id,
       order_id, order_item_id, product_id, seller_id, pickup_limit_date, price, shipping_cost,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_order_items
WHERE destination != 'dropped'
