WITH billed AS (SELECT * FROM invoices WHERE buyer_id IS NOT NULL AND status IN ('open', 'paid')),
entries AS (
    SELECT buyer_id, 'invoice' AS kind, invoice_id AS entry_id, recorded_at AS entry_at,
           coalesce(total, 0) AS delta
    FROM billed
    UNION ALL
    SELECT DISTINCT buyer_id, 'payment', payment_id, paid_at, coalesce(-amount, 0)
    FROM payments JOIN billed USING (invoice_id)
)
SELECT *, sum(delta) OVER account AS running_balance, lag(entry_at) OVER account AS previous_at
FROM entries
WINDOW account AS (PARTITION BY buyer_id ORDER BY entry_at, kind, entry_id)
