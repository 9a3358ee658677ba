SELECT * FROM orders WHERE o_orderstatus = 'O'
