SELECT dataset, column_name, count(*) AS cells,
       count(*) - count(trimmed) AS blank,
       count(*) FILTER (trimmed != cell) AS padded,
       count(trimmed) - count(typed) AS unreadable,
       coalesce(max(length(trimmed)), 0)::INTEGER AS max_length
FROM every_cell
GROUP BY ALL
