SELECT * REPLACE (nullif(o_orderstatus, '') AS o_orderstatus) FROM orders
