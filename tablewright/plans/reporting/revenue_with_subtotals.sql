WITH sold AS (
    SELECT invoice_id, year(issued_on)::INTEGER AS issue_year, country,
           (SELECT min(category) FROM products AS p WHERE p.product_id = l.product_id) AS category,
           round(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)), 2) AS amount
    FROM invoice_lines AS l JOIN invoices USING (invoice_id)
    WHERE status IN ('open', 'paid')
)
SELECT (3 - bit_count(grouping(issue_year, country, category)))::INTEGER AS grain,
       issue_year, country, category,
       count(*) AS n_lines,
       count(DISTINCT invoice_id) AS n_invoices,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue
FROM sold
GROUP BY ROLLUP (issue_year, country, category)
