SELECT dataset, record_key, count(*) AS row_count, count(DISTINCT md5_hash) AS versions,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM keyed_rows
WHERE record_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
