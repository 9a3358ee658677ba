WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (ORDER BY created_at, buyer_id) AS place FROM buyers
), claims AS (
    SELECT place, buyer_id, 'email' AS key, [email] AS value FROM ranked WHERE email IS NOT NULL
    UNION ALL
    SELECT place, buyer_id, 'tax_no', [tax_no] FROM ranked WHERE tax_no IS NOT NULL
    UNION ALL
    SELECT place, buyer_id, 'name', [country, buyer_name] FROM ranked
    WHERE country IS NOT NULL AND buyer_name IS NOT NULL
), conflicts AS MATERIALIZED (
    SELECT b.buyer_id, a.buyer_id AS elder, a.place,
           string_agg(key, ',' ORDER BY key) AS shared_keys
    FROM claims a JOIN claims b USING (key, value) WHERE a.place < b.place GROUP BY ALL
), guesses(step, dropped, before) AS (
    -- Drop whoever has an elder that the last guess kept, until the guess repeats itself.
    SELECT 0, []::BIGINT[], NULL::BIGINT[]
    UNION ALL
    SELECT step + 1,
           (SELECT coalesce(list(DISTINCT buyer_id ORDER BY buyer_id), [])
            FROM conflicts WHERE NOT list_contains(dropped, elder)),
           dropped
    FROM guesses WHERE dropped IS DISTINCT FROM before
), blocked AS (
    SELECT buyer_id, arg_min(elder, place) AS blocked_by, arg_min(shared_keys, place) AS shared_keys
    FROM conflicts WHERE elder NOT IN (SELECT unnest(dropped) FROM guesses WHERE dropped = before)
    GROUP BY ALL
)
SELECT buyer_id, blocked_by IS NULL AS kept, blocked_by, shared_keys
FROM buyers LEFT JOIN blocked USING (buyer_id)
