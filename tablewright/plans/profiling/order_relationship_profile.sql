WITH parents AS (
    SELECT 'n_regionkey' AS name, r_regionkey AS key FROM region
    UNION ALL SELECT 'c_nationkey', n_nationkey FROM nation
    UNION ALL SELECT 's_nationkey', n_nationkey FROM nation
    UNION ALL SELECT 'o_custkey', c_custkey FROM customer
    UNION ALL SELECT 'l_orderkey', o_orderkey FROM orders
    UNION ALL SELECT 'l_partkey', p_partkey FROM part
    UNION ALL SELECT 'l_suppkey', s_suppkey FROM supplier
),
children AS (
    SELECT 'n_regionkey' AS name, n_regionkey AS key FROM nation
    UNION ALL SELECT 'c_nationkey', c_nationkey FROM customer
    UNION ALL SELECT 's_nationkey', s_nationkey FROM supplier
    UNION ALL SELECT 'o_custkey', o_custkey FROM orders
    UNION ALL SELECT 'l_orderkey', l_orderkey FROM lineitem
    UNION ALL SELECT 'l_partkey', l_partkey FROM lineitem
    UNION ALL SELECT 'l_suppkey', l_suppkey FROM lineitem
),
families AS (
    SELECT name, (SELECT count(*) FROM children AS c WHERE c.name = p.name AND c.key = p.key) AS n
    FROM parents AS p
),
strays AS (SELECT * FROM children ANTI JOIN parents USING (name, key)),
relationships AS (
    SELECT unnest(['n_regionkey', 'c_nationkey', 's_nationkey', 'o_custkey',
                   'l_orderkey', 'l_partkey', 'l_suppkey']) AS child_column
)
SELECT child_column,
       count(n) AS n_parents,
       count(n) FILTER (n = 0) AS n_childless,
       min(n) AS min_children,
       max(n) AS max_children,
       sum(n)::DOUBLE / count(n) AS mean_children,
       (SELECT count(*) - count(key) FROM strays AS s WHERE s.name = child_column) AS n_null,
       (SELECT count(key) FROM strays AS s WHERE s.name = child_column) AS n_orphans
FROM relationships LEFT JOIN families ON name = child_column
GROUP BY child_column
