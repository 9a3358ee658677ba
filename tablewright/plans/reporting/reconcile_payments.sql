SELECT coalesce(i.invoice_id, p.invoice_id) AS invoice_id, payment_id, total, amount,
       CASE WHEN payment_id IS NULL THEN 'invoice_only' WHEN i.invoice_id IS NULL THEN 'payment_only'
            ELSE 'both' END AS side
FROM invoices AS i FULL JOIN (SELECT DISTINCT * FROM payments) AS p ON p.invoice_id = i.invoice_id
