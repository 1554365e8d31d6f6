WITH firsts AS (
    SELECT *, load_ts > (SELECT min(load_ts) FROM raw_order_items) AS is_candidate
    FROM typed_order_items
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key, is_candidate ORDER BY load_ts, row_id) = 1
)
SELECT row_id, order_id, order_item_id, md5_hash,
       CASE WHEN md5_hash IN (SELECT md5_hash FROM firsts WHERE NOT is_candidate) THEN 'archive'
            WHEN record_key IN (SELECT record_key FROM firsts WHERE NOT is_candidate) THEN 'dropped'
            ELSE 'final' END AS destination
FROM firsts
WHERE is_candidate
