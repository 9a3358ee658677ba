WITH deciding AS (
    SELECT * FROM buyer_edits
    QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, edit_id DESC) = 1
)
SELECT buyer_id, buyer_name, email, segment, balance, 'kept' AS origin
FROM buyers ANTI JOIN deciding USING (buyer_id)
UNION ALL
SELECT buyer_id, buyer_name, email, segment, balance,
       if(buyer_id IN (SELECT buyer_id FROM buyers), 'updated', 'inserted')
FROM deciding
WHERE op <> 'D'
