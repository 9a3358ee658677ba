WITH cutoffs(state, cutoff) AS (VALUES ('old', TIMESTAMP '2025-02-01'), ('new', TIMESTAMP '2025-03-01')),
deciding AS (
    SELECT * FROM buyer_edits JOIN cutoffs ON changed_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY state, buyer_id ORDER BY changed_at DESC, edit_id DESC) = 1
),
states AS (
    SELECT state, buyer_id, buyer_name, email, segment, balance
    FROM (SELECT *, unnest(['old', 'new']) AS state FROM buyers) ANTI JOIN deciding USING (state, buyer_id)
    UNION ALL
    SELECT state, buyer_id, buyer_name, email, segment, balance FROM deciding WHERE op <> 'D'
),
compared AS (
    SELECT coalesce(o.buyer_id, n.buyer_id) AS buyer_id,
           CASE WHEN o.buyer_id IS NULL THEN 'added' WHEN n.buyer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           concat_ws(',',
               if(o.balance IS DISTINCT FROM n.balance, 'balance', NULL),
               if(o.buyer_name IS DISTINCT FROM n.buyer_name, 'buyer_name', NULL),
               if(o.email IS DISTINCT FROM n.email, 'email', NULL),
               if(o.segment IS DISTINCT FROM n.segment, 'segment', NULL)) AS differing,
           o.balance AS old_balance,
           n.balance AS new_balance
    FROM (SELECT * FROM states WHERE state = 'old') AS o
    FULL JOIN (SELECT * FROM states WHERE state = 'new') AS n ON o.buyer_id = n.buyer_id
)
SELECT buyer_id, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns,
       old_balance, new_balance
FROM compared
WHERE change_kind <> 'changed' OR differing <> ''
