SELECT dataset, load_ts, count(*) AS received,
       count(*) FILTER (destination = 'stage') AS staged,
       count(*) FILTER (destination = 'archive') AS archived,
       count(*) FILTER (record_key IS NULL) AS dropped_keyless,
       count(record_key) FILTER (destination = 'dropped') AS dropped_repeats
FROM keyed_rows
GROUP BY ALL
