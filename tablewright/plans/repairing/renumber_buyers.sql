WITH numbered AS (
    SELECT buyer_id, parent_id, row_number() OVER (ORDER BY created_at, buyer_id) AS new_id
    FROM buyers
)
SELECT own.new_id AS buyer_id,
       parent.new_id AS parent_id,
       own.buyer_id AS old_id,
       (SELECT count(*) FROM invoices WHERE invoices.buyer_id = own.buyer_id) AS n_invoices
FROM numbered AS own LEFT JOIN numbered AS parent ON parent.buyer_id = own.parent_id
