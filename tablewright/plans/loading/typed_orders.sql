SELECT * REPLACE (o_totalprice::VARCHAR::DECIMAL(18, 2) AS o_totalprice, o_orderdate::DATE AS o_orderdate)
FROM orders
