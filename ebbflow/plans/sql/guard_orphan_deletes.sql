-- Each line-item change with whether the admission rules apply it: a delete
-- passes when the running weight stays at or above the lowest earlier
-- running weight below zero.
SELECT seq, op, op = '+' OR (op = '-' AND p >= least(0, coalesce(pmin, 0))) AS accepted
FROM (SELECT *, min(p) OVER (PARTITION BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmin
      FROM lineitem_p)
