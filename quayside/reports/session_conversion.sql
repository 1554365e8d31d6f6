SELECT attribute, attribute_value, count(*) AS sessions, sum(revenue)::BIGINT AS purchases,
       100 * sum(revenue) / count(*) AS conversion_pct
FROM (
    SELECT revenue,
           unnest(['month', 'operating_systems', 'browser', 'region', 'traffic_type',
                   'visitor_type', 'weekend']) AS attribute,
           unnest([month, operating_systems::VARCHAR, browser::VARCHAR, region::VARCHAR,
                   traffic_type::VARCHAR, visitor_type, weekend::VARCHAR]) AS attribute_value
    FROM (SELECT DISTINCT * EXCLUDE (row_id, load_ts, md5_hash) FROM typed_sessions)
    WHERE revenue IS NOT NULL
)
GROUP BY ALL
