SELECT dataset, record_key,
       if(load_ts > first_load, md5_hash, NULL) AS md5_hash,
       if(load_ts > first_load, load_ts, NULL) AS dv_load_timestamp
FROM (SELECT *, min(load_ts) OVER (PARTITION BY dataset) AS first_load FROM keyed_rows)
WHERE destination = 'stage'
