WITH RECURSIVE held AS (
    SELECT buyer_id, 'tax ' || tax_no AS identifier FROM buyers WHERE tax_no <> ''
    UNION ALL
    SELECT buyer_id,
           'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM buyers WHERE trim(email, ' ') <> ''
),
spokes AS (SELECT buyer_id, min(buyer_id) OVER (PARTITION BY identifier) AS hub FROM held),
links AS (SELECT buyer_id AS a, hub AS b FROM spokes UNION SELECT hub, buyer_id FROM spokes),
connected(buyer_id, other_id) AS (
    SELECT buyer_id, buyer_id FROM buyers
    UNION
    SELECT buyer_id, b FROM connected JOIN links ON a = other_id
),
merged AS (
    SELECT c.buyer_id, first(o.buyer_id ORDER BY o.created_at, o.buyer_id) AS survivor_id, count(*) AS group_size
    FROM connected AS c JOIN buyers AS o ON o.buyer_id = c.other_id
    GROUP BY c.buyer_id
),
repointed AS (
    SELECT survivor_id AS buyer_id, count(*) AS n FROM invoices JOIN merged USING (buyer_id) GROUP BY survivor_id
)
SELECT buyer_id, survivor_id, group_size, coalesce(n, 0) AS n_invoices
FROM merged LEFT JOIN repointed USING (buyer_id)
