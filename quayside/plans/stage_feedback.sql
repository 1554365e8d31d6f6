SELECT row_id, destination,
       feedback_id, order_id, feedback_score, feedback_form_sent_date, feedback_answer_date,
       md5_hash, load_ts AS dv_load_timestamp
FROM routed_feedback
