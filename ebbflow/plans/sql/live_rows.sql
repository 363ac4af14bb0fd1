-- Live rows of the six change logs.  Copies of one seq count once.  A keyed
-- table's live row is the first insert after the key's last delete; a line
-- row's live copies are its final running weight minus the lowest running
-- weight below zero.  A keyed change is accepted when its op differs from the
-- key's previous op.
region_d AS (
  SELECT * FROM region_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
region_acc AS (
  SELECT *, op <> coalesce(lag(op) OVER (PARTITION BY r_regionkey ORDER BY seq), '-') AS accepted FROM region_d),
region_live AS (
  SELECT d.seq, d.r_regionkey, d.r_name, d.r_comment FROM region_d d
  WHERE d.op = '+' AND NOT EXISTS (
    SELECT 1 FROM region_d x WHERE x.r_regionkey = d.r_regionkey AND x.op = '-' AND x.seq > d.seq)
  QUALIFY row_number() OVER (PARTITION BY d.r_regionkey ORDER BY d.seq) = 1),
nation_d AS (
  SELECT * FROM nation_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
nation_acc AS (
  SELECT *, op <> coalesce(lag(op) OVER (PARTITION BY n_nationkey ORDER BY seq), '-') AS accepted FROM nation_d),
nation_live AS (
  SELECT d.seq, d.n_nationkey, d.n_name, d.n_regionkey, d.n_comment FROM nation_d d
  WHERE d.op = '+' AND NOT EXISTS (
    SELECT 1 FROM nation_d x WHERE x.n_nationkey = d.n_nationkey AND x.op = '-' AND x.seq > d.seq)
  QUALIFY row_number() OVER (PARTITION BY d.n_nationkey ORDER BY d.seq) = 1),
supplier_d AS (
  SELECT * FROM supplier_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
supplier_acc AS (
  SELECT *, op <> coalesce(lag(op) OVER (PARTITION BY s_suppkey ORDER BY seq), '-') AS accepted FROM supplier_d),
supplier_live AS (
  SELECT d.seq, d.s_suppkey, d.s_name, d.s_address, d.s_nationkey, d.s_phone, d.s_acctbal, d.s_comment FROM supplier_d d
  WHERE d.op = '+' AND NOT EXISTS (
    SELECT 1 FROM supplier_d x WHERE x.s_suppkey = d.s_suppkey AND x.op = '-' AND x.seq > d.seq)
  QUALIFY row_number() OVER (PARTITION BY d.s_suppkey ORDER BY d.seq) = 1),
customer_d AS (
  SELECT * FROM customer_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
customer_acc AS (
  SELECT *, op <> coalesce(lag(op) OVER (PARTITION BY c_custkey ORDER BY seq), '-') AS accepted FROM customer_d),
customer_live AS (
  SELECT d.seq, d.c_custkey, d.c_name, d.c_address, d.c_nationkey, d.c_phone, d.c_acctbal, d.c_mktsegment, d.c_comment FROM customer_d d
  WHERE d.op = '+' AND NOT EXISTS (
    SELECT 1 FROM customer_d x WHERE x.c_custkey = d.c_custkey AND x.op = '-' AND x.seq > d.seq)
  QUALIFY row_number() OVER (PARTITION BY d.c_custkey ORDER BY d.seq) = 1),
orders_d AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
orders_acc AS (
  SELECT *, op <> coalesce(lag(op) OVER (PARTITION BY o_orderkey ORDER BY seq), '-') AS accepted FROM orders_d),
orders_live AS (
  SELECT d.seq, d.o_orderkey, d.o_custkey, d.o_orderstatus, d.o_totalprice, d.o_orderdate, d.o_orderpriority, d.o_clerk, d.o_shippriority, d.o_comment FROM orders_d d
  WHERE d.op = '+' AND NOT EXISTS (
    SELECT 1 FROM orders_d x WHERE x.o_orderkey = d.o_orderkey AND x.op = '-' AND x.seq > d.seq)
  QUALIFY row_number() OVER (PARTITION BY d.o_orderkey ORDER BY d.seq) = 1),
lineitem_d AS (
  SELECT * FROM lineitem_changes QUALIFY row_number() OVER (PARTITION BY seq) = 1),
lineitem_p AS (
  SELECT *, sum(CASE op WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END) OVER (
    PARTITION BY l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment
    ORDER BY seq ROWS UNBOUNDED PRECEDING) AS p
  FROM lineitem_d),
lineitem_live AS (
  SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment,
         CAST(max_by(p, seq) - least(0, min(p)) AS BIGINT) AS copies
  FROM lineitem_p GROUP BY ALL HAVING max_by(p, seq) - least(0, min(p)) > 0)
