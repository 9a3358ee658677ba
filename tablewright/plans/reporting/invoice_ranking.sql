SELECT invoice_id, total,
       row_number() OVER (ORDER BY total DESC, invoice_id) AS place,
       rank() OVER (ORDER BY total DESC) AS total_rank,
       (1 + 10 * (place - 1) // count(*) OVER ())::INTEGER AS decile
FROM invoices
WHERE total IS NOT NULL
