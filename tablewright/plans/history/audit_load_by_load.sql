WITH loads(load_no, cutoff) AS (
    VALUES (0, TIMESTAMP '-infinity'), (1, TIMESTAMP '2025-02-01'), (2, TIMESTAMP '2025-03-01'),
           (3, TIMESTAMP '2025-04-01'), (4, TIMESTAMP 'infinity')
), deciding AS (
    SELECT load_no, e.* FROM loads JOIN buyer_edits e ON logged_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY load_no, buyer_id ORDER BY changed_at DESC, edit_id DESC
    ) = 1
), standing AS (
    SELECT load_no, buyer_id, b.parent_id,
           if(op IS NULL, b.email, e.email) AS email,
           if(op IS NULL, b.segment, e.segment) AS segment,
           if(op IS NULL, b.balance, e.balance) AS balance
    FROM (FROM loads, buyers) b FULL JOIN deciding e USING (load_no, buyer_id)
    WHERE op IS DISTINCT FROM 'D'
), offences(load_no, constraint_name) AS (
    SELECT load_no, 'segment_filled' FROM standing WHERE segment IS NULL
    UNION ALL
    SELECT load_no, 'balance_not_negative' FROM standing WHERE balance < 0
    UNION ALL
    SELECT load_no, 'email_unique' FROM standing GROUP BY load_no, email HAVING count(email) > 1
    UNION ALL
    SELECT load_no, 'parent_exists'
    FROM standing c ANTI JOIN standing p ON p.load_no = c.load_no AND p.buyer_id = c.parent_id
    WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT load_no, 'invoice_buyer'
    FROM (FROM loads, invoices) ANTI JOIN standing USING (load_no, buyer_id)
    WHERE buyer_id IS NOT NULL
    UNION ALL
    SELECT load_no, 'buyer_has_invoices' FROM standing ANTI JOIN invoices USING (buyer_id)
), names(constraint_name) AS (
    VALUES ('segment_filled'), ('balance_not_negative'), ('email_unique'), ('parent_exists'),
           ('invoice_buyer'), ('buyer_has_invoices')
)
SELECT load_no, constraint_name, count(o.load_no) AS violations
FROM (FROM loads, names) LEFT JOIN offences o USING (load_no, constraint_name)
GROUP BY ALL
