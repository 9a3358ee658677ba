WITH RECURSIVE valid AS (
    SELECT invoice_id, buyer_id, recorded_at, total,
           row_number() OVER (PARTITION BY buyer_id ORDER BY recorded_at, invoice_id, total) AS turn
    FROM invoice_batch SEMI JOIN buyers USING (buyer_id)
    WHERE total IS NOT NULL
),
steps(buyer_id, turn, refused, balance_after) AS (
    SELECT buyer_id, 0::BIGINT, false, coalesce(balance, 0)::DECIMAL(38, 2) FROM buyers
    UNION ALL
    SELECT v.buyer_id,
           v.turn,
           v.total > greatest(s.balance_after, 0),
           s.balance_after - if(v.total > greatest(s.balance_after, 0), 0, v.total)
    FROM steps s JOIN valid v ON v.buyer_id = s.buyer_id AND v.turn = s.turn + 1
)
SELECT invoice_id, buyer_id, recorded_at, total,
       if(refused, 'refused', 'posted') AS outcome, balance_after
FROM valid JOIN steps USING (buyer_id, turn)
UNION ALL
SELECT invoice_id, i.buyer_id, recorded_at, total, 'invalid', NULL
FROM invoice_batch i LEFT JOIN buyers b ON b.buyer_id = i.buyer_id
WHERE total IS NULL OR b.buyer_id IS NULL
