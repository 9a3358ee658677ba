WITH archived AS (
    SELECT invoice_id, strftime(issued_on, '%Y-%m') AS month
    FROM invoices
    WHERE status = 'paid' AND issued_on < DATE '2024-01-01'
),
all_rows AS (
    SELECT 'invoices' AS table_name, invoice_id FROM invoices
    UNION ALL SELECT 'invoice_lines', invoice_id FROM invoice_lines
    UNION ALL SELECT 'payments', invoice_id FROM payments
)
SELECT table_name, coalesce(month, 'live') AS stored_in,
       count(*) AS n_rows, count(DISTINCT invoice_id) AS n_invoices
FROM all_rows LEFT JOIN archived USING (invoice_id)
GROUP BY ALL
