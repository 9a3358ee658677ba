WITH deciding AS (
    SELECT * FROM buyer_edits
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, edit_id DESC) = 1
),
states AS (
    SELECT 'before' AS state, buyer_id, email, segment, balance FROM buyers
    UNION ALL SELECT 'after', buyer_id, email, segment, balance FROM buyers ANTI JOIN deciding USING (buyer_id)
    UNION ALL SELECT 'after', buyer_id, email, segment, balance FROM deciding WHERE op <> 'D'
),
offenders AS (
    SELECT state, 'segment_filled' AS constraint_name, buyer_id AS offender_id FROM states WHERE segment IS NULL
    UNION ALL
    SELECT state, 'balance_not_negative', buyer_id FROM states WHERE balance < 0
    UNION ALL
    SELECT state, 'email_unique', buyer_id FROM states QUALIFY count(email) OVER (PARTITION BY state, email) > 1
    UNION ALL
    SELECT state, 'invoice_buyer', invoice_id
    FROM (SELECT *, unnest(['before', 'after']) AS state FROM invoices) ANTI JOIN states USING (state, buyer_id)
    WHERE buyer_id IS NOT NULL
)
SELECT constraint_name, offender_id,
       CASE WHEN count(*) = 2 THEN 'remaining' WHEN min(state) = 'after' THEN 'introduced'
            ELSE 'resolved' END AS effect
FROM offenders
GROUP BY constraint_name, offender_id
