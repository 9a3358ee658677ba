SELECT invoice_id, status, due_on AS issued_on, issued_on AS due_on, total, true AS changed
FROM invoices AS i WHERE i.due_on < i.issued_on
UNION ALL
SELECT invoice_id, status, issued_on, due_on, total, false
FROM invoices WHERE (due_on < issued_on) IS NOT TRUE
