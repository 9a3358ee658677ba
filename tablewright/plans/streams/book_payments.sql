WITH vetted AS (
    SELECT DISTINCT payment_id, invoice_id, amount,
           nullif(concat_ws(',',
               if(amount IS NULL, 'amount_filled', NULL),
               if(amount <= 0, 'amount_positive', NULL),
               if(invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices),
                  'invoice_exists', NULL),
               if(received_at < paid_at, 'times_ordered', NULL)
           ), '') AS broken
    FROM payments
)
SELECT payment_id, invoice_id, amount, if(broken IS NULL, 'inserted', 'rejected') AS outcome, broken
FROM vetted
