SELECT o_orderkey, o_orderstatus, l_orderkey IS NOT NULL AS has_line, l_linenumber, l_partkey, l_quantity
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
