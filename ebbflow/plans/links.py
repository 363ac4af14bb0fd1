"""How live rows of different tables meet: the pairwise joins of the Q5 plan,
orphans that fall out of them, and children that arrive before parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import in_year
from ..operators.admission import admitted
from ..operators.scan import chunk_bounds, deal, next_value, previous_value, with_chunk
from ..sources.logs import LINEITEM, ORDERS
from .live import LiveTables
from .q5 import geography, local_suppliers


def join_customer_orders(live: LiveTables) -> DataFrame:
    """Live orders with their live customer: o_orderkey, o_custkey, c_nationkey, o_orderdate."""
    o = live.orders.select("o_orderkey", "o_custkey", "o_orderdate")
    c = live.customer.select("c_custkey", "c_nationkey")
    return o.join(c, o.o_custkey == c.c_custkey).select("o_orderkey", "o_custkey", "c_nationkey", "o_orderdate")


def join_orders_lineitem(live: LiveTables) -> DataFrame:
    """Live line copies with their live order, merged per distinct key values."""
    li = live.lineitem.select("l_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice", "l_discount", "copies")
    o = live.orders.select("o_orderkey", "o_custkey")
    j = li.join(o, li.l_orderkey == o.o_orderkey)
    return (j.groupBy("o_orderkey", "l_linenumber", "l_suppkey", "l_extendedprice", "l_discount", "o_custkey")
            .agg(F.sum("copies").cast("long").alias("copies")))


def join_region_nation(live: LiveTables) -> DataFrame:
    """Live nations with their live region: n_nationkey, n_name, n_regionkey, r_name."""
    return geography(live)


def join_nation_supplier(live: LiveTables) -> DataFrame:
    """Live suppliers with their live nation and region: s_suppkey, s_nationkey, n_name, r_name."""
    return local_suppliers(live)


def customer_order_lines(live: LiveTables, year: int = 1994) -> DataFrame:
    """Customers joined to their orders of a year and those orders' line copies,
    merged per distinct key values."""
    c = live.customer.select("c_custkey", "c_nationkey")
    o = live.orders.where(in_year("o_orderdate", year)).select("o_orderkey", "o_custkey")
    li = live.lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount", "copies")
    co = o.join(c, o.o_custkey == c.c_custkey)
    j = li.join(co, li.l_orderkey == co.o_orderkey)
    return (j.groupBy("c_custkey", "c_nationkey", "o_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
            .agg(F.sum("copies").cast("long").alias("copies")))


def orphan_orders(live: LiveTables) -> DataFrame:
    """Live orders whose customer is null or not live: o_orderkey, o_custkey."""
    o = live.orders.select("o_orderkey", "o_custkey")
    c = live.customer.select("c_custkey")
    return o.join(c, o.o_custkey == c.c_custkey, "left_anti")


def orphan_line_items(live: LiveTables, order_log: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Order keys with live line copies but no live order: l_orderkey,
    line_copies, ever_inserted (an admitted insert of that order exists)."""
    lines = live.lineitem.groupBy("l_orderkey").agg(F.sum("copies").cast("long").alias("line_copies"))
    o = live.orders.select("o_orderkey")
    orphans = lines.join(o, lines.l_orderkey == o.o_orderkey, "left_anti")
    ever = (admitted(order_log.select("seq", "op", "o_orderkey"), ORDERS, rows_per_chunk=rows_per_chunk)
            .where(F.col("accepted") & (F.col("op") == "+"))
            .select(F.col("o_orderkey").alias("_k")).distinct()
            .withColumn("_e", F.lit(True)))
    j = orphans.join(ever, orphans.l_orderkey == ever._k, "left")
    return j.select("l_orderkey", "line_copies", F.coalesce("_e", F.lit(False)).alias("ever_inserted"))


def children_before_parents(order_log: DataFrame, lineitem_log: DataFrame,
                            rows_per_chunk: int | None = None) -> DataFrame:
    """Admitted line-item inserts that arrive while their order is not live:
    seq, l_orderkey, order_seq (the first admitted order insert after it).

    Admitted order changes and line inserts are merged into one stream per
    order key; a scan in seq order carries the last order change forward and
    the next order insert backward. How to split that scan is read off the logs.
    """
    n_orders, n_lines = order_log.count(), lineitem_log.count()
    changes = order_log.select("seq", F.col("o_orderkey").alias("k")).unionByName(lineitem_log.select("seq", F.col("l_orderkey").alias("k")))
    bounds = chunk_bounds(changes, rows_per_chunk, n_orders + n_lines, "k")
    orders = (admitted(order_log.select("seq", "op", "o_orderkey"), ORDERS, rows_per_chunk=rows_per_chunk, n_rows=n_orders).where("accepted")
              .select("seq", F.col("o_orderkey").alias("k"), F.col("op").alias("_oop"),
                      F.lit(None).cast("boolean").alias("_line")))
    lines = (admitted(lineitem_log.drop("changed_at"), LINEITEM, rows_per_chunk=rows_per_chunk, n_rows=n_lines)
             .where(F.col("accepted") & (F.col("op") == "+"))
             .select("seq", F.col("l_orderkey").alias("k"), F.lit(None).cast("string").alias("_oop"),
                     F.lit(True).alias("_line")))
    ev = orders.unionByName(lines).where(F.col("k").isNotNull())
    ev, chunked = with_chunk(ev if bounds else deal(ev, "k", n_orders + n_lines), bounds), bool(bounds)
    ev = previous_value(ev, ["k"], "_oop", "_last_op", chunked)
    ev = ev.withColumn("_ins_seq", F.when(F.col("_oop") == "+", F.col("seq")))
    ev = next_value(ev, ["k"], "_ins_seq", "order_seq", chunked)
    waiting = F.col("_line") & (F.col("_last_op").isNull() | (F.col("_last_op") == "-"))
    return ev.where(waiting).select("seq", F.col("k").alias("l_orderkey"), "order_seq")


def hot_supplier_report(lineitem_live: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Suppliers whose live line copies are at least ``threshold`` of all live
    copies with a supplier: l_suppkey, line_copies, share.

    The total is one number computed first; the per-supplier counts are
    combined map-side, so a hot supplier costs one row per task.
    """
    per = (lineitem_live.where(F.col("l_suppkey").isNotNull())
           .groupBy("l_suppkey").agg(F.sum("copies").cast("long").alias("line_copies")))
    total = per.agg(F.sum("line_copies")).first()[0] or 0
    if total == 0:
        return per.limit(0).withColumn("share", F.lit(0.0))
    share = F.col("line_copies") / F.lit(float(total))
    return per.withColumn("share", share).where(F.col("line_copies") >= F.lit(threshold * total))
