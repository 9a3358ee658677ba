SELECT i.invoice_id, count(l.invoice_id) AS n_children
FROM invoices AS i LEFT JOIN invoice_lines AS l ON l.invoice_id = i.invoice_id
GROUP BY ALL
HAVING n_children NOT BETWEEN 1 AND 50
