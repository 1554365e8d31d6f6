SELECT *, inferred_type != lag(inferred_type, 1, inferred_type)
              OVER (PARTITION BY column_name ORDER BY load_ts) AS drifted
FROM (
    SELECT load_ts, column_name, count(trimmed) AS filled,
           CASE count(trimmed)
               WHEN 0 THEN 'empty'
               WHEN count(*) FILTER (lower(trimmed) IN ('true', 'false')) THEN 'boolean'
               WHEN count(TRY_CAST(trimmed AS BIGINT))
                   FILTER (regexp_full_match(trimmed, '[+-]?\d+'))
                   THEN 'integer'
               WHEN count(*) FILTER (regexp_full_match(
                   trimmed, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')) THEN 'double'
               ELSE 'string' END AS inferred_type
    FROM every_cell
    WHERE dataset = 'sessions'
    GROUP BY load_ts, column_name
)
