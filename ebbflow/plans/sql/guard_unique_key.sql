-- Each customer change with whether the admission rules apply it.
SELECT seq, c_custkey, op, accepted FROM customer_acc
