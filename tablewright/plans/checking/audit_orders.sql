SELECT 'orders' AS table_name, 'orders_key' AS constraint_name, 'unique' AS kind, count(*) AS violations
FROM (SELECT 1 FROM orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1)
UNION ALL
SELECT 'lineitem', 'lineitem_key', 'unique', count(*)
FROM (
    SELECT 1 FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
    GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
)
UNION ALL
SELECT 'orders', 'orders_customer_filled', 'not_null', count(*) FROM orders WHERE o_custkey IS NULL
UNION ALL
SELECT 'orders', 'orders_customer', 'foreign_key', count(o_custkey)
FROM orders ANTI JOIN customer ON o_custkey = c_custkey
UNION ALL
SELECT 'lineitem', 'lineitem_order', 'foreign_key', count(l_orderkey)
FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
UNION ALL
SELECT 'customer', 'customer_balance', 'rule', count(*) FROM customer WHERE c_acctbal < 0
UNION ALL
SELECT 'orders', 'orders_have_lines', 'cardinality', count(*)
FROM orders ANTI JOIN lineitem ON l_orderkey = o_orderkey
