-- raw
-- Net 1994 Q5 revenue by pure change counting: each joined combination of
-- change rows weighs the product of their +1/-1 weights.
WITH w AS (SELECT 1 AS dummy)
SELECT n_name,
       CAST(sum(wr * wn * ws * wc * wo * wl * l_extendedprice * (1 - l_discount)) AS DECIMAL(38,4)) AS net_revenue,
       CAST(sum(wr * wn * ws * wc * wo * wl) AS BIGINT) AS net_records
FROM (SELECT *, CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS wc FROM customer_changes) c
JOIN (SELECT *, CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS wo FROM order_changes
      WHERE o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01') o ON o_custkey = c_custkey
JOIN (SELECT *, CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS wl FROM lineitem_changes) l ON l_orderkey = o_orderkey
JOIN (SELECT *, CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS ws FROM supplier_changes) s
  ON s_suppkey = l_suppkey AND s_nationkey = c_nationkey
JOIN (SELECT *, CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS wn FROM nation_changes) n ON n_nationkey = s_nationkey
JOIN (SELECT *, CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END AS wr FROM region_changes) r ON r_regionkey = n_regionkey
GROUP BY n_name
