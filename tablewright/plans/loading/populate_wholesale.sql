WITH b AS (
    SELECT buyer_id,
           CASE WHEN buyer_id IS NULL OR count(*) OVER (PARTITION BY buyer_id) > 1 THEN 'bad_key'
                WHEN buyer_name IS NULL THEN 'bad_value'
                ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM buyers)
),
p AS (
    SELECT product_id,
           CASE WHEN product_id IS NULL OR count(*) OVER (PARTITION BY product_id) > 1 THEN 'bad_key'
                WHEN list_price < 0 THEN 'bad_value'
                ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM products)
),
i AS (
    SELECT invoice_id,
           CASE WHEN invoice_id IS NULL OR count(*) OVER (PARTITION BY invoice_id) > 1 THEN 'bad_key'
                WHEN total < 0 THEN 'bad_value'
                WHEN buyer_id IS NOT NULL
                     AND buyer_id NOT IN (SELECT buyer_id FROM b WHERE outcome = 'loaded') THEN 'no_parent'
                ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM invoices)
),
l AS (
    SELECT CASE WHEN invoice_id IS NULL OR line_no IS NULL
                     OR count(*) OVER (PARTITION BY invoice_id, line_no) > 1 THEN 'bad_key'
                WHEN quantity < 1 THEN 'bad_value'
                WHEN invoice_id NOT IN (SELECT invoice_id FROM i WHERE outcome = 'loaded') THEN 'no_parent'
                WHEN product_id IS NOT NULL
                     AND product_id NOT IN (SELECT product_id FROM p WHERE outcome = 'loaded') THEN 'no_parent'
                ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT * FROM invoice_lines)
)
SELECT 'buyers' AS table_name, outcome, count(*) AS n_rows FROM b GROUP BY outcome
UNION ALL SELECT 'products', outcome, count(*) FROM p GROUP BY outcome
UNION ALL SELECT 'invoices', outcome, count(*) FROM i GROUP BY outcome
UNION ALL SELECT 'invoice_lines', outcome, count(*) FROM l GROUP BY outcome
