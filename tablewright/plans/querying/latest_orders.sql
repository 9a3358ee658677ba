SELECT o_custkey,
       row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey)::INTEGER
           AS recency,
       o_orderkey, o_orderdate
FROM orders
WHERE o_custkey IS NOT NULL
QUALIFY recency <= 3
