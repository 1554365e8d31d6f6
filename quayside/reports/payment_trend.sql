WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, payment_type,
           count(*) AS txn_cnt,
           coalesce(sum(payment_value_money), 0)::DECIMAL(24, 2) AS paid,
           avg(payment_installments) AS avg_installments
    FROM staged_payments JOIN staged_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.order_month, this.payment_type, this.txn_cnt,
       100 * this.txn_cnt / sum(this.txn_cnt) OVER (PARTITION BY this.order_month) AS pct,
       this.paid, this.avg_installments,
       this.txn_cnt - coalesce(prior.txn_cnt, 0) AS txn_change
FROM monthly this
LEFT JOIN monthly prior
    ON prior.order_month = this.order_month - INTERVAL 1 MONTH
   AND prior.payment_type IS NOT DISTINCT FROM this.payment_type
