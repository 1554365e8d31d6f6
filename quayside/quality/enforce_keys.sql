WITH checked AS (
    SELECT *, load_ts = max(load_ts) OVER (PARTITION BY dataset) AS is_new
    FROM keyed_rows
    QUALIFY is_new OR destination = 'stage'
)
SELECT dataset, row_id, record_key,
       CASE WHEN record_key IS NULL THEN 'null_key'
            WHEN NOT first(is_new) OVER same_key THEN 'stored_key'
            WHEN row_number() OVER same_key > 1 THEN 'repeated_key'
            WHEN row_number() OVER same_hash > 1 THEN 'repeated_hash' END AS violation
FROM checked
WINDOW same_key AS (PARTITION BY dataset, record_key ORDER BY load_ts, row_id),
       same_hash AS (PARTITION BY dataset, md5_hash ORDER BY load_ts, row_id)
QUALIFY is_new AND violation IS NOT NULL
