SELECT o_orderkey, o_totalprice, c_custkey, c_name, n_name
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
