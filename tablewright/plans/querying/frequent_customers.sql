SELECT o_custkey,
       count(*) AS n_orders,
       coalesce(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(38, 2) AS spent,
       max(o_orderdate) AS last_order
FROM orders
WHERE o_custkey IS NOT NULL
GROUP BY o_custkey
HAVING count(*) >= 15
