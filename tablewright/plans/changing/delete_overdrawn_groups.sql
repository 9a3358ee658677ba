WITH RECURSIVE gone(buyer_id, depth) AS (
    SELECT buyer_id, 0 FROM buyers WHERE balance < 0
    UNION ALL
    SELECT buyers.buyer_id, depth + 1
    FROM gone JOIN buyers ON buyers.parent_id = gone.buyer_id
    WHERE (balance < 0) IS NOT TRUE
)
SELECT gone.buyer_id, depth, count(DISTINCT i.invoice_id) AS n_invoices, count(l.invoice_id) AS n_lines
FROM gone
LEFT JOIN invoices AS i ON i.buyer_id = gone.buyer_id
LEFT JOIN invoice_lines AS l ON l.invoice_id = i.invoice_id
GROUP BY ALL
