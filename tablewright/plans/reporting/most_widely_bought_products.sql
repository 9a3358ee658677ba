SELECT row_number() OVER (ORDER BY count(DISTINCT buyer_id) DESC, product_id)::INTEGER AS place,
       product_id, count(DISTINCT buyer_id) AS n_buyers, count(*) AS n_lines
FROM invoice_lines JOIN invoices USING (invoice_id)
WHERE product_id IS NOT NULL AND buyer_id IS NOT NULL
GROUP BY product_id
QUALIFY place <= 20
