WITH added AS (
    SELECT * FROM invoice_batch ANTI JOIN invoices USING (invoice_id)
    WHERE invoice_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
)
SELECT invoice_id, status,
       if(status = 'open', due_on + 14, due_on) AS due_on,
       (SELECT count(*) FROM invoice_lines AS l WHERE l.invoice_id = i.invoice_id) AS n_lines
FROM (SELECT * FROM invoices UNION ALL SELECT * FROM added) AS i
WHERE status IS DISTINCT FROM 'draft'
