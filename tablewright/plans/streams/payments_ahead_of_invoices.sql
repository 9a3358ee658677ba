SELECT DISTINCT payment_id, invoice_id, received_at, recorded_at,
       CASE WHEN recorded_at IS NULL THEN 'missing'
            WHEN recorded_at <= received_at + INTERVAL 168 HOURS THEN 'deferred'
            ELSE 'too_late' END AS outcome
FROM payments LEFT JOIN invoices USING (invoice_id)
WHERE invoice_id IS NOT NULL AND (recorded_at IS NULL OR recorded_at > received_at)
