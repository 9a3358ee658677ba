WITH vetted AS (
    SELECT invoice_id, buyer_id, total,
           nullif(concat_ws(',',
               CASE WHEN buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT buyer_id FROM buyers)
                    THEN 'buyer_exists' END,
               CASE WHEN buyer_id IS NULL THEN 'buyer_filled' END,
               CASE WHEN invoice_id IS NULL THEN 'id_filled' END,
               CASE WHEN invoice_id IS NOT NULL
                         AND (count(*) OVER (PARTITION BY invoice_id) > 1
                              OR invoice_id IN (SELECT invoice_id FROM invoices))
                    THEN 'id_unique' END,
               CASE WHEN total < 0 THEN 'total_not_negative' END
           ), '') AS broken
    FROM invoice_batch
)
SELECT invoice_id, buyer_id, total, if(broken IS NULL, 'inserted', 'rejected') AS outcome, broken FROM vetted
UNION ALL
SELECT invoice_id, buyer_id, total, 'existing', NULL FROM invoices
