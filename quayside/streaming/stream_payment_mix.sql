SELECT payment_type, count(*) AS txn_cnt,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS pct,
       avg(payment_installments) AS avg_installments
FROM staged_payments
GROUP BY payment_type
