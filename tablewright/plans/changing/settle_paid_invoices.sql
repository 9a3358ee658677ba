WITH covered AS (
    SELECT i.invoice_id, i.status AS old_status,
           coalesce(sum(p.amount), 0)::DECIMAL(38, 2) AS received,
           coalesce(i.status = 'open' AND i.total > 0 AND received >= i.total, false) AS changed
    FROM invoices AS i LEFT JOIN (SELECT DISTINCT * FROM payments) AS p ON p.invoice_id = i.invoice_id
    GROUP BY i.invoice_id, i.status, i.total
)
SELECT invoice_id, if(changed, 'paid', old_status) AS status, received, changed FROM covered
