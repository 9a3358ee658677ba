WITH kept AS (SELECT product_id FROM products WHERE (list_price < 0) IS NOT TRUE),
gone AS (SELECT product_id FROM products EXCEPT SELECT product_id FROM kept),
remaining AS (
    SELECT 'products' AS table_name, product_id FROM kept
    UNION ALL
    SELECT 'price_periods', product_id FROM price_periods ANTI JOIN gone USING (product_id)
    UNION ALL
    SELECT 'invoice_lines', if(product_id IN (SELECT product_id FROM gone), NULL, product_id)
    FROM invoice_lines
)
SELECT table_name, product_id, count(*) AS n_rows FROM remaining GROUP BY ALL
