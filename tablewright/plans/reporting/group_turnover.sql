WITH RECURSIVE placed(buyer_id, root_id, depth, path) AS (
    SELECT buyer_id, buyer_id, 0, [buyer_id]
    FROM buyers WHERE parent_id IS NULL OR parent_id NOT IN (SELECT buyer_id FROM buyers)
    UNION ALL
    SELECT buyers.buyer_id, root_id, depth + 1, list_append(path, buyers.buyer_id)
    FROM placed JOIN buyers ON buyers.parent_id = placed.buyer_id
),
turnover AS (SELECT buyer_id, sum(total) AS total FROM invoices GROUP BY buyer_id),
below AS (
    SELECT owner_id, count(*) AS n_members, coalesce(sum(total), 0)::DECIMAL(38, 2) AS group_total
    FROM (SELECT buyer_id, unnest(path) AS owner_id FROM placed) LEFT JOIN turnover USING (buyer_id)
    GROUP BY owner_id
)
SELECT buyer_id, root_id, depth, n_members, group_total FROM placed JOIN below ON owner_id = buyer_id
