SELECT pearson_r * (pairs - 1) / pairs AS pearson_corr, pearson_r
FROM (
    SELECT count(*) AS pairs,
           if(count(DISTINCT delay) > 1 AND count(DISTINCT score) > 1, corr(delay, score), NULL)
               AS pearson_r
    FROM (
        SELECT trunc(epoch(delivered_date - estimated_time_delivery) / 86400) AS delay,
               feedback_score AS score
        FROM staged_feedback JOIN staged_orders USING (order_id)
    )
    WHERE delay IS NOT NULL AND score IS NOT NULL
)
