SELECT feedback_id, order_id, feedback_score, user_name,
       trunc(epoch(delivered_date - estimated_time_delivery) / 86400)::INTEGER AS delay_days,
       greatest(form.load_ts, placed.load_ts) AS matched_at
FROM staged_feedback form JOIN staged_orders placed USING (order_id)
