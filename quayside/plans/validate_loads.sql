WITH sortable AS (
    SELECT *,
           dataset IN ('order_items', 'payments') AS is_numbered,
           if(is_numbered, regexp_replace(record_key, '\|-?\d+$', ''), record_key) AS key_text,
           if(is_numbered, split_part(record_key, '|', -1)::INTEGER, 0) AS key_number
    FROM keyed_rows
)
SELECT dataset,
       count(*) FILTER (destination = 'stage') AS stage_rows,
       count(*) FILTER (destination = 'archive') AS archive_rows,
       0::BIGINT AS repeated_keys,
       0::BIGINT AS missing_audit,
       coalesce(list(md5_hash ORDER BY key_text, key_number) FILTER (destination = 'stage'), [])[:5]
           AS preview_hashes
FROM (VALUES ('orders'), ('order_items'), ('payments'), ('products'), ('sellers'), ('users'),
             ('feedback')) feeds (dataset)
LEFT JOIN sortable USING (dataset)
GROUP BY dataset
