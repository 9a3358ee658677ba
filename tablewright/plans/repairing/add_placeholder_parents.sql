WITH held(table_name, row_key) AS (
    SELECT 'buyers', buyer_id FROM buyers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'invoices', invoice_id FROM invoices
),
referred(table_name, row_key) AS (
    SELECT 'buyers', buyer_id FROM invoices
    UNION ALL SELECT 'buyers', parent_id FROM buyers
    UNION ALL SELECT 'products', product_id FROM invoice_lines
    UNION ALL SELECT 'products', product_id FROM price_periods
    UNION ALL SELECT 'invoices', invoice_id FROM invoice_lines
    UNION ALL SELECT 'invoices', invoice_id FROM payments
)
SELECT table_name, row_key, count(*) AS n_rows, false AS is_placeholder, 0 AS n_adopted
FROM held
GROUP BY table_name, row_key
UNION ALL
SELECT table_name, row_key, 1, true, count(*)
FROM referred ANTI JOIN held USING (table_name, row_key)
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
