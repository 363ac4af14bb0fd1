-- Order keys with live line copies but no live order.
SELECT l_orderkey, CAST(sum(copies) AS BIGINT) AS line_copies,
       l_orderkey IN (SELECT o_orderkey FROM orders_acc WHERE op = '+' AND accepted) AS ever_inserted
FROM lineitem_live
WHERE l_orderkey NOT IN (SELECT o_orderkey FROM orders_live)
GROUP BY l_orderkey
