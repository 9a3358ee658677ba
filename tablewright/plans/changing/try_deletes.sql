WITH statements(statement_name) AS (VALUES ('drafts'), ('voids'), ('negative_buyers')),
gone AS (
    SELECT 'drafts' AS name, invoice_id FROM invoices WHERE status = 'draft'
    UNION ALL SELECT 'voids', invoice_id FROM invoices WHERE status = 'void'
    UNION ALL SELECT 'negative_buyers', invoice_id FROM invoices JOIN buyers USING (buyer_id) WHERE balance < 0
),
effects AS (
    SELECT statement_name,
           (SELECT count(*) FROM payments JOIN gone USING (invoice_id) WHERE name = statement_name) AS n_blocking,
           (SELECT count(*) FROM buyers WHERE balance < 0 AND statement_name = 'negative_buyers') AS n_buyers,
           (SELECT count(*) FROM gone WHERE name = statement_name) AS n_invoices,
           (SELECT count(*) FROM invoice_lines JOIN gone USING (invoice_id) WHERE name = statement_name) AS n_lines
    FROM statements
)
SELECT statement_name,
       if(n_blocking > 0, 'refused', 'applied') AS outcome,
       n_blocking,
       (SELECT count(*) FROM buyers) - if(n_blocking > 0, 0, n_buyers) AS buyers_left,
       (SELECT count(*) FROM invoices) - if(n_blocking > 0, 0, n_invoices) AS invoices_left,
       (SELECT count(*) FROM invoice_lines) - if(n_blocking > 0, 0, n_lines) AS lines_left
FROM effects
