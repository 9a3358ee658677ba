WITH findings AS (
    SELECT invoice_id, 'lines without invoice' AS finding
    FROM invoice_lines ANTI JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT invoice_id, 'payments without invoice'
    FROM payments ANTI JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT invoice_id, 'invoice without lines'
    FROM invoices ANTI JOIN invoice_lines USING (invoice_id)
    UNION ALL
    SELECT invoice_id, 'repeated line numbers' FROM invoice_lines
    WHERE line_no IS NOT NULL QUALIFY count(*) OVER (PARTITION BY invoice_id, line_no) > 1
)
SELECT invoice_id, count(*) AS n_rows, finding
FROM findings WHERE invoice_id IS NOT NULL GROUP BY ALL
