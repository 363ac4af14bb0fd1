-- raw
-- Order change rows dated in 1994, every copy.
SELECT seq, op, o_orderkey, o_orderdate FROM order_changes
WHERE o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01'
