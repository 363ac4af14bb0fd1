-- Live line copies with their live order, merged per key values.
SELECT o_orderkey, l_linenumber, l_suppkey, l_extendedprice, l_discount, o_custkey,
       CAST(sum(copies) AS BIGINT) AS copies
FROM lineitem_live JOIN orders_live ON l_orderkey = o_orderkey
GROUP BY ALL
