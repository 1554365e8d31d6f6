SELECT order_id,
       coalesce(charges, 0)::DECIMAL(24, 2) AS billed,
       coalesce(payments, 0)::DECIMAL(24, 2) AS paid,
       (paid - billed)::DECIMAL(24, 2) AS difference,
       CASE WHEN charges IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payments'
            WHEN paid > billed THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM (
    SELECT order_id,
           coalesce(sum(price_money), 0) + coalesce(sum(shipping_cost_money), 0) AS charges
    FROM staged_order_items GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, coalesce(sum(payment_value_money), 0) AS payments
    FROM staged_payments GROUP BY order_id
) USING (order_id)
WHERE charges IS DISTINCT FROM payments
