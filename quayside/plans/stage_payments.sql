SELECT row_id, destination,
       order_id, payment_sequential, payment_type, payment_installments, payment_value,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_payments
