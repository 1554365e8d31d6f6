SELECT trunc(epoch(delivered_date - estimated_time_delivery) / 86400)::INTEGER AS delay_days,
       count(*) AS pairs,
       avg(feedback_score) AS avg_score,
       stddev_samp(feedback_score) AS stddev_score,
       100 * sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_pct
FROM staged_feedback JOIN staged_orders USING (order_id)
WHERE delay_days IS NOT NULL AND feedback_score IS NOT NULL
GROUP BY delay_days
