WITH hashed AS (
    SELECT staged.* EXCLUDE (md5_hash),
           md5(lower(concat(cells.order_id, '|', cells.feedback_score, '|',
                            cells.feedback_form_sent_date, '|', cells.feedback_answer_date)))
               AS md5_hash
    FROM staged_feedback staged JOIN cells_feedback cells USING (row_id)
)
SELECT feedback_id, order_id, feedback_score, feedback_form_sent_date, feedback_answer_date,
       if(load_ts = min(load_ts) OVER (PARTITION BY md5_hash), 'final', 'archive') AS layer,
       md5_hash, load_ts AS dv_load_timestamp
FROM hashed
