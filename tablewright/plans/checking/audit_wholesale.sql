SELECT 'buyers' AS table_name, 'buyer_name' AS constraint_name, 'not_null' AS kind, count(*) AS violations
FROM buyers WHERE buyer_name IS NULL
UNION ALL SELECT 'products', 'sku', 'not_null', count(*) FROM products WHERE sku IS NULL
UNION ALL SELECT 'invoices', 'buyer_id', 'not_null', count(*) FROM invoices WHERE buyer_id IS NULL
UNION ALL SELECT 'invoice_lines', 'line_no', 'not_null', count(*) FROM invoice_lines WHERE line_no IS NULL

UNION ALL SELECT 'buyers', 'tax_no', 'unique', count(tax_no)
FROM (SELECT tax_no FROM buyers GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'products', 'product_id', 'unique', count(product_id)
FROM (SELECT product_id FROM products GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'invoices', 'invoice_no', 'unique', count(invoice_no)
FROM (SELECT invoice_no FROM invoices GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'payments', 'payment_id', 'unique', count(payment_id)
FROM (SELECT payment_id FROM payments GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'invoice_lines', 'line_key', 'unique', count(*)
FROM (SELECT invoice_id, line_no FROM invoice_lines GROUP BY ALL HAVING count(*) > 1)
WHERE invoice_id IS NOT NULL AND line_no IS NOT NULL

UNION ALL SELECT 'invoices', 'buyer_id', 'foreign_key', count(buyer_id)
FROM invoices ANTI JOIN buyers USING (buyer_id)
UNION ALL SELECT 'buyers', 'parent_id', 'foreign_key', count(owned.parent_id)
FROM buyers AS owned ANTI JOIN buyers AS owner ON owned.parent_id = owner.buyer_id
UNION ALL SELECT 'invoice_lines', 'invoice_id', 'foreign_key', count(invoice_id)
FROM invoice_lines ANTI JOIN invoices USING (invoice_id)
UNION ALL SELECT 'payments', 'invoice_id', 'foreign_key', count(invoice_id)
FROM payments ANTI JOIN invoices USING (invoice_id)
UNION ALL SELECT 'invoice_lines', 'product_id', 'foreign_key', count(product_id)
FROM invoice_lines ANTI JOIN products USING (product_id)
UNION ALL SELECT 'invoices', 'depot', 'foreign_key', count(*)
FROM invoices ANTI JOIN depots USING (country, depot_code)
WHERE country IS NOT NULL AND depot_code IS NOT NULL

UNION ALL SELECT 'invoices', 'total', 'rule', count(*) FROM invoices WHERE total < 0
UNION ALL SELECT 'invoice_lines', 'quantity', 'rule', count(*) FROM invoice_lines WHERE quantity < 0
UNION ALL SELECT 'payments', 'amount', 'rule', count(*) FROM payments WHERE amount < 0

UNION ALL SELECT 'invoices', 'line_count', 'cardinality', count(*)
FROM invoices AS i
WHERE (SELECT count(*) FROM invoice_lines AS l WHERE l.invoice_id = i.invoice_id) NOT BETWEEN 1 AND 50
