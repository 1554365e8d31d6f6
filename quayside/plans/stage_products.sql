SELECT row_id, destination,
       product_id, product_category, product_name_length, product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_products
