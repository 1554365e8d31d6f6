SELECT payment_type, count(*) AS txn_cnt,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct
FROM staged_payments
GROUP BY payment_type
ORDER BY txn_cnt DESC, payment_type NULLS FIRST
