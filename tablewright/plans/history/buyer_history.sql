WITH moments AS (
    SELECT buyer_id, changed_at, buyer_name, email, segment, balance,
           if(op = 'D', 'absent', json_array(buyer_name, email, segment, balance::VARCHAR)::VARCHAR) AS state
    FROM buyer_edits
    QUALIFY row_number() OVER (PARTITION BY buyer_id, changed_at ORDER BY edit_id DESC) = 1
),
changes AS (
    SELECT * FROM moments
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY buyer_id ORDER BY changed_at)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY buyer_id ORDER BY changed_at) AS valid_to FROM changes
)
SELECT buyer_id, row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at) AS version_no,
       buyer_name, email, segment, balance, changed_at AS valid_from, valid_to
FROM periods
WHERE state <> 'absent'
