SELECT dataset, record_key,
       first(record_key) OVER (alike ORDER BY load_ts, row_id) AS kept_key,
       count(*) OVER alike AS group_size
FROM keyed_rows
WHERE destination = 'stage'
WINDOW alike AS (PARTITION BY dataset, lower(record_key))
QUALIFY group_size > 1
