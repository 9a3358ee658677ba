WITH RECURSIVE above(buyer_id, owner_id) AS (
    SELECT buyer_id, parent_id FROM buyers
    UNION
    SELECT above.buyer_id, buyers.parent_id FROM above JOIN buyers ON buyers.buyer_id = above.owner_id
),
members AS (
    SELECT buyer_id, min(owner_id) AS cycle_id, count(*)::INTEGER AS cycle_length
    FROM above
    GROUP BY buyer_id
    HAVING bool_or(owner_id = buyer_id)
),
affected(buyer_id, cycle_id, cycle_length, steps_to_cycle) AS (
    SELECT buyer_id, cycle_id, cycle_length, 0 FROM members
    UNION ALL
    SELECT buyers.buyer_id, cycle_id, cycle_length, steps_to_cycle + 1
    FROM affected JOIN buyers ON buyers.parent_id = affected.buyer_id
    WHERE buyers.buyer_id NOT IN (SELECT buyer_id FROM members)
)
SELECT * FROM affected
