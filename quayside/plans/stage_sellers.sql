SELECT row_id, destination,
       seller_id, seller_zip_code, seller_city, seller_state,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_sellers
