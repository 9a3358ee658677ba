SELECT invoice_id, line_no, quantity, unit_price, discount
FROM invoice_lines
WHERE quantity <= 0 OR unit_price < 0 OR discount < 0 OR discount > 1
