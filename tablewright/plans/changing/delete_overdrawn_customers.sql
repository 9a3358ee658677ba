WITH gone_customers AS (SELECT c_custkey FROM customer WHERE c_acctbal < 0),
gone_orders AS (SELECT o_orderkey FROM orders SEMI JOIN gone_customers ON o_custkey = c_custkey)
SELECT 'customer' AS table_name, c_custkey AS row_key, count(*) AS n_rows
FROM customer ANTI JOIN gone_customers USING (c_custkey) GROUP BY c_custkey
UNION ALL
SELECT 'orders', o_orderkey, count(*) FROM orders ANTI JOIN gone_orders USING (o_orderkey) GROUP BY o_orderkey
UNION ALL
SELECT 'lineitem', l_orderkey, count(*)
FROM lineitem ANTI JOIN gone_orders ON l_orderkey = o_orderkey GROUP BY l_orderkey
