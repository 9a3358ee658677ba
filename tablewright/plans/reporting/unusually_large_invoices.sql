SELECT invoice_id, buyer_id, total,
       count(*) OVER the_rest AS n_others,
       sum(total) OVER the_rest AS others_total
FROM invoices
WHERE buyer_id IS NOT NULL AND total IS NOT NULL
WINDOW the_rest AS (
    PARTITION BY buyer_id ORDER BY invoice_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY n_others >= 1 AND total * n_others > 3 * others_total
