SELECT l_orderkey, l_linenumber, l_shipdate, o_orderdate,
       (o_orderdate::DATE - l_shipdate::DATE)::INTEGER AS days_early
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate < o_orderdate
