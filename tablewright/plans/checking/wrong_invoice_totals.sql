WITH summed AS (
    SELECT i.invoice_id, i.total,
           coalesce(sum(round(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)), 2)), 0)
               ::DECIMAL(38, 2) AS lines_total,
           count(l.invoice_id) AS n_lines
    FROM invoices AS i LEFT JOIN invoice_lines AS l ON l.invoice_id = i.invoice_id
    GROUP BY ALL
)
SELECT invoice_id, total, lines_total, (total - lines_total)::DECIMAL(38, 2) AS difference, n_lines
FROM summed
WHERE total <> lines_total
