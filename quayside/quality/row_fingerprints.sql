WITH listed AS (
    SELECT row_id, strftime(r.load_ts, '%Y-%m-%d %H:%M:%S') AS load_time,
           [r.feedback_id, r.order_id, r.feedback_score, r.feedback_form_sent_date,
            r.feedback_answer_date] AS untouched,
           [coalesce(cell, '') FOR cell IN [c.feedback_id, c.order_id, c.feedback_score,
                                            c.feedback_form_sent_date, c.feedback_answer_date]]
               AS trimmed,
           array_to_string([coalesce(cell, 'None') FOR cell IN untouched], '|') AS raw_text
    FROM raw_feedback r JOIN cells_feedback c USING (row_id)
)
SELECT row_id,
       md5(lower(array_to_string(trimmed, '|'))) AS hash_canonical,
       md5(raw_text) AS hash_raw,
       md5(raw_text || '|' || load_time) AS hash_salted,
       md5(concat('feedback_id=', trimmed[1], '|order_id=', trimmed[2],
                  '|feedback_score=', trimmed[3],
                  '|feedback_form_sent_date=', trimmed[4], '|feedback_answer_date=', trimmed[5],
                  '|dv_load_timestamp=', load_time)) AS hash_labelled,
       md5(concat_ws('|', untouched[1], untouched[2], untouched[3], untouched[4], untouched[5]))
           AS hash_skip_nulls
FROM listed
