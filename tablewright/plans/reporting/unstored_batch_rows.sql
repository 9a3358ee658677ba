SELECT invoice_id, invoice_no, buyer_id, total, recorded_at
FROM (SELECT * FROM invoice_batch EXCEPT ALL SELECT * FROM invoices)
