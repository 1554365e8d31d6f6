SELECT avg(payment_installments) AS avg_installments FROM staged_payments
