SELECT order_id, milestone, lag(milestone) OVER in_sequence AS previous_milestone,
       date_diff('second', reached, lag(reached) OVER in_sequence) AS seconds_early
FROM (
    SELECT order_id, unnest([1, 2, 3, 4]) AS step,
           unnest(['order_date', 'order_approved_date', 'pickup_date', 'delivered_date'])
               AS milestone,
           unnest([order_date, order_approved_date, pickup_date, delivered_date]) AS reached
    FROM staged_orders
)
WHERE reached IS NOT NULL
WINDOW in_sequence AS (PARTITION BY order_id ORDER BY step)
QUALIFY seconds_early > 0
