SELECT bank_ref,
       count(DISTINCT payment_id) AS n_payments,
       first(payment_id ORDER BY received_at, payment_id) AS first_payment_id,
       max(received_at) AS last_received_at
FROM payments
WHERE bank_ref IS NOT NULL
GROUP BY bank_ref
HAVING n_payments > 1
