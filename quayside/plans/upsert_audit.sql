SELECT staged.order_id, staged.payment_sequential, staged.payment_type,
       staged.payment_installments, staged.payment_value,
       latest.md5_hash, latest.load_ts AS dv_load_timestamp
FROM staged_payments staged
JOIN (
    FROM typed_payments
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY load_ts DESC, row_id DESC) = 1
) latest USING (record_key)
