WITH facts AS (
    SELECT * FROM invoices
    UNION ALL
    SELECT * FROM invoice_batch ANTI JOIN invoices USING (invoice_id)
    WHERE invoice_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY invoice_id) = 1
),
last_edits AS (
    SELECT f.invoice_id, e.*
    FROM facts f JOIN buyer_edits e ON e.buyer_id = f.buyer_id AND e.changed_at <= f.recorded_at
    QUALIFY row_number() OVER (PARTITION BY f.invoice_id ORDER BY changed_at DESC, edit_id DESC) = 1
)
SELECT f.invoice_id, f.buyer_id, f.recorded_at, f.total,
       coalesce(e.op <> 'D', b.buyer_id IS NOT NULL) AS buyer_known,
       if(e.op <> 'D', e.edit_id, NULL) AS edit_id,
       CASE WHEN e.op IS NULL THEN b.buyer_name WHEN e.op <> 'D' THEN e.buyer_name END AS buyer_name,
       CASE WHEN e.op IS NULL THEN b.segment WHEN e.op <> 'D' THEN e.segment END AS segment,
       d.depot_name
FROM facts f
LEFT JOIN last_edits e ON e.invoice_id = f.invoice_id
LEFT JOIN buyers b ON b.buyer_id = f.buyer_id
LEFT JOIN depots d ON d.country = f.country AND d.depot_code = f.depot_code
