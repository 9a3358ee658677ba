SELECT buyer_id, edit_id, changed_at, buyer_name, email, segment, balance
FROM buyer_edits
QUALIFY row_number() OVER (PARTITION BY buyer_id ORDER BY changed_at DESC, edit_id DESC) = 1 AND op <> 'D'
