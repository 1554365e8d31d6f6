SELECT row_id, destination,
       user_name, customer_zip_code, customer_city, customer_state,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_users
