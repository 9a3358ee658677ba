SELECT invoice_id, line_no, count(*) AS n_rows
FROM invoice_lines
WHERE invoice_id IS NOT NULL AND line_no IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
