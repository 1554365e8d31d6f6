SELECT 'dim_' || dataset AS dimension, column_name,
       count(*) FILTER (destination = 'stage') AS row_count,
       count(typed) FILTER (destination = 'stage') AS filled,
       count(DISTINCT typed) FILTER (destination = 'stage') AS distinct_values
FROM every_cell JOIN keyed_rows USING (dataset, row_id)
GROUP BY ALL
