SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderpriority
FROM orders
WHERE o_orderstatus IN ('O', 'P') AND o_totalprice BETWEEN 100000 AND 200000 AND o_orderpriority LIKE '1-%'
