WITH cells AS (
    SELECT 'buyers.buyer_id' AS name, buyer_id AS value FROM buyers
    UNION ALL SELECT 'buyers.parent_id', parent_id FROM buyers
    UNION ALL SELECT 'products.product_id', product_id FROM products
    UNION ALL SELECT 'invoices.invoice_id', invoice_id FROM invoices
    UNION ALL SELECT 'invoices.buyer_id', buyer_id FROM invoices
    UNION ALL SELECT 'invoice_lines.invoice_id', invoice_id FROM invoice_lines
    UNION ALL SELECT 'invoice_lines.product_id', product_id FROM invoice_lines
    UNION ALL SELECT 'payments.invoice_id', invoice_id FROM payments
),
held AS (SELECT name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL),
names AS (
    SELECT unnest(['buyers.buyer_id', 'buyers.parent_id', 'products.product_id', 'invoices.invoice_id',
                   'invoices.buyer_id', 'invoice_lines.invoice_id', 'invoice_lines.product_id',
                   'payments.invoice_id']) AS name
),
measured AS (
    SELECT child.name AS child_column, parent.name AS parent_column,
           (SELECT count(*) FROM held WHERE name = child.name) AS n_values,
           (SELECT count(*) FROM held AS c JOIN held AS p USING (value)
            WHERE c.name = child.name AND p.name = parent.name) AS n_contained,
           NOT EXISTS (SELECT 1 FROM held WHERE name = parent.name AND n > 1) AS parent_unique
    FROM names AS child JOIN names AS parent ON child.name <> parent.name
)
SELECT *, n_values > 0 AND n_contained >= 0.95 * n_values AS is_candidate FROM measured
