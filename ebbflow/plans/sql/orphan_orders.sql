-- Live orders whose customer is null or not live.
SELECT o_orderkey, o_custkey FROM orders_live
WHERE o_custkey IS NULL OR o_custkey NOT IN (SELECT c_custkey FROM customer_live)
