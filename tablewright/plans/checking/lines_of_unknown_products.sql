SELECT invoice_id, line_no, product_id, quantity
FROM invoice_lines ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
