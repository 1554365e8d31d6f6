SELECT dataset, row_id, column_name, if(typed IS NULL, 'unreadable', 'too_long') AS reason, cell
FROM every_cell
WHERE dataset != 'sessions'
  AND trimmed IS NOT NULL
  AND (typed IS NULL OR kind = 'text' AND length(trimmed) > CASE
           WHEN column_name IN ('seller_zip_code', 'customer_zip_code') THEN 20
           WHEN column_name IN ('seller_city', 'customer_city') THEN 100
           WHEN column_name IN ('seller_state', 'customer_state') THEN 100
           ELSE 64 END)
