WITH parts AS (
    SELECT invoice_no,
           regexp_replace(invoice_no, '-?[0-9]+$', '') AS series,
           try_cast(regexp_extract(invoice_no, '[0-9]+$') AS DECIMAL(38, 0)) AS number
    FROM invoices
    WHERE invoice_no IS NOT NULL
),
used AS (SELECT DISTINCT series, number FROM parts WHERE number IS NOT NULL)
SELECT series,
       number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
       last_missing - number AS n_missing,
       'gap' AS finding
FROM used
QUALIFY n_missing > 0
UNION ALL
SELECT DISTINCT invoice_no, NULL, NULL, NULL, 'unreadable' FROM parts WHERE number IS NULL
