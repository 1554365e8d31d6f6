WITH per_load AS (
    SELECT *, [customer_zip_code, customer_city, customer_state] AS address
    FROM typed_users
    WHERE user_name IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_name, load_ts)
), versions AS (
    FROM per_load
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY user_name ORDER BY load_ts)
)
SELECT user_name, customer_zip_code, customer_city, customer_state,
       (row_number() OVER in_order)::INTEGER AS version_no,
       load_ts AS valid_from,
       lead(load_ts) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY user_name ORDER BY load_ts)
