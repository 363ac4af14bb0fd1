-- Live orders with their live customer's nation.
SELECT o_orderkey, o_custkey, c_nationkey, o_orderdate
FROM orders_live JOIN customer_live ON o_custkey = c_custkey
