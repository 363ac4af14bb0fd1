"""TPC-H Q5 over live rows: revenue per nation from local suppliers.

The joined rows of standard Q5 pair each live line copy with its live order
(of the chosen year) and customer, and with the live supplier that shipped it
when that supplier sits in the customer's nation; the nation must be live and
belong to a live region (optionally one region by exact name).

Plan shape: dimensions (region, nation, supplier) are joined first into a
"local supplier" table; line sales are joined to their orders and customers
and then *aggregated per (supplier, customer nation)* before meeting the
suppliers.  Because a live supplier key matches at most one supplier row, this
eager aggregation gives the same totals while a hot supplier collapses
map-side instead of skewing the join.  Join strategies are left to adaptive
execution, which broadcasts a side only after measuring it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, in_year, line_revenue, money_text, normalized_segment, round_money
from .live import LiveTables

DEFAULT_YEAR = 1994


def geography(live: LiveTables, region: str | None = None) -> DataFrame:
    """Live nations attached to their live region: n_nationkey, n_name, n_regionkey, r_name."""
    r = live.region.select("r_regionkey", "r_name")
    if region is not None:
        r = r.where(F.col("r_name") == F.lit(region))
    n = live.nation.select("n_nationkey", "n_name", "n_regionkey")
    return n.join(r, n.n_regionkey == r.r_regionkey).select("n_nationkey", "n_name", "n_regionkey", "r_name")


def local_suppliers(live: LiveTables, region: str | None = None) -> DataFrame:
    """Live suppliers of live nations with a live region: s_suppkey, s_nationkey, n_name, r_name."""
    g = geography(live, region)
    s = live.supplier.select("s_suppkey", "s_nationkey")
    return s.join(g, s.s_nationkey == g.n_nationkey).select("s_suppkey", "s_nationkey", "n_name", "r_name")


def customer_orders(live: LiveTables, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Live orders of a year (any dated order when year is None) with their live customer."""
    o = live.orders.drop("seq")
    o = o.where(in_year("o_orderdate", year)) if year is not None else o.where(F.col("o_orderdate").isNotNull())
    c = live.customer.select("c_custkey", "c_nationkey", "c_mktsegment")
    return o.join(c, o.o_custkey == c.c_custkey).drop("o_custkey")


def line_sales(live: LiveTables) -> DataFrame:
    """Live line copies: l_orderkey, l_suppkey, revenue (exact, null when the
    discount is), copies."""
    return live.lineitem.select("l_orderkey", "l_suppkey", line_revenue().alias("revenue"), "copies")


def sales(live: LiveTables, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Line copies joined to their order and customer."""
    ls = line_sales(live)
    co = customer_orders(live, year)
    return ls.join(co, ls.l_orderkey == co.o_orderkey)


def _sums(revenue: str = "revenue", copies: str = "copies"):
    return [F.sum(F.col(revenue) * F.col(copies)).alias("_rev"),
            F.sum(copies).alias("_n"),
            F.sum(F.when(F.col(revenue).isNotNull(), F.col(copies))).alias("_nn")]


def local_totals(live: LiveTables, year: int | None = DEFAULT_YEAR, region: str | None = None,
                 sales_keys: list | tuple = (), group_keys: list | tuple = ("n_name",)) -> DataFrame:
    """Unrounded standard-Q5 sums per ``group_keys``: ``_rev`` (revenue, nulls
    skipped), ``_n`` (joined rows) and ``_nn`` (rows with a revenue).

    ``sales_keys`` are columns of the sales side (e.g. ``o_orderdate`` or
    ``c_mktsegment`` expressions as (name, Column) pairs) kept through the
    pre-aggregation; ``group_keys`` may use them and the supplier-side columns
    ``s_suppkey``, ``n_name`` and ``r_name``.
    """
    s = sales(live, year)
    extra = [c.alias(n) for n, c in sales_keys]
    pre = s.groupBy("l_suppkey", "c_nationkey", *extra).agg(*_sums())
    sup = local_suppliers(live, region)
    j = pre.join(sup, (pre.l_suppkey == sup.s_suppkey) & (pre.c_nationkey == sup.s_nationkey))
    return j.groupBy(*group_keys).agg(F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"),
                                      F.sum("_nn").alias("_nn"))


def _finish(df: DataFrame, keys) -> DataFrame:
    return df.select(*keys, round_money(F.col("_rev")).alias("revenue"),
                     F.col("_n").cast("long").alias("total_records"))


def totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Line copies (revenue, copies) added up: keys, revenue (rounded half-up), total_records."""
    return _finish(lines.groupBy(*keys).agg(*_sums()), keys)


def q5_standard(live: LiveTables, year: int = DEFAULT_YEAR, region: str | None = None) -> DataFrame:
    """Revenue per nation from a year's orders whose line supplier is in the
    customer's nation: n_name, revenue (rounded half-up), total_records."""
    return _finish(local_totals(live, year, region), ["n_name"])


def revenue_by_nation_year(live: LiveTables) -> DataFrame:
    """Standard Q5 for every order year at once: order_year, n_name, revenue, total_records."""
    keys = [("order_year", F.year("o_orderdate"))]
    t = local_totals(live, None, None, keys, ("order_year", "n_name"))
    return _finish(t, [F.col("order_year").cast("int").alias("order_year"), "n_name"])


def revenue_by_region(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard Q5 rolled up to regions, rounded once: r_name, revenue, total_records."""
    return _finish(local_totals(live, year, None, (), ("r_name",)), ["r_name"])


def nation_segment_revenue(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard Q5 split by normalized market segment: n_name, segment, revenue, total_records."""
    keys = [("segment", normalized_segment())]
    return _finish(local_totals(live, year, None, keys, ("n_name", "segment")), ["n_name", "segment"])


def revenue_by_order_priority(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard Q5 split by order priority as stored: n_name, o_orderpriority, revenue, total_records."""
    keys = [("o_orderpriority", F.col("o_orderpriority"))]
    return _finish(local_totals(live, year, None, keys, ("n_name", "o_orderpriority")), ["n_name", "o_orderpriority"])


def nation_trade_matrix(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue of a year's lines per nation of the supplier that shipped them
    and nation of the customer; both nations must be live in a live region.

    Sums per (supplier, customer nation) come first, as in standard Q5, which
    is the part of the result where both nations are the same."""
    pre = sales(live, year).groupBy("l_suppkey", "c_nationkey").agg(*_sums())
    pairs = pre.join(live.supplier.select("s_suppkey", "s_nationkey"), F.expr("l_suppkey = s_suppkey")).groupBy(
        F.col("s_nationkey").alias("supp_nationkey"), F.col("c_nationkey").alias("cust_nationkey")).agg(
        *[F.sum(c).alias(c) for c in ("_rev", "_n")])
    for side in ("supp", "cust"):
        names = geography(live).select(F.col("n_nationkey").alias(f"{side}_nationkey"), F.col("n_name").alias(f"{side}_nation"))
        pairs = pairs.join(names, f"{side}_nationkey")
    return _finish(pairs, ["supp_nationkey", "cust_nationkey", "supp_nation", "cust_nation"])


def line_outcomes(live: LiveTables) -> DataFrame:
    """Every live line item with what becomes of it in standard Q5: order_year,
    outcome, l_orderkey, l_linenumber, l_suppkey, revenue, copies.

    The outcome is ``counted`` or the first link that is missing: no_order,
    no_order_date, no_customer, no_supplier, other_nation, no_nation, no_region.
    """
    lines = live.lineitem.select("l_orderkey", "l_linenumber", "l_suppkey", line_revenue().alias("revenue"), "copies")
    orders = live.orders.select("o_orderkey", "o_custkey", "o_orderdate").join(
        live.customer.select("c_custkey", "c_nationkey"), F.expr("o_custkey = c_custkey"), "left")
    places = live.nation.select("n_nationkey", "n_regionkey").join(live.region.select("r_regionkey"), F.expr("n_regionkey = r_regionkey"), "left")
    suppliers = live.supplier.select("s_suppkey", "s_nationkey").join(places, F.expr("s_nationkey = n_nationkey"), "left")
    joined = lines.join(orders, F.expr("l_orderkey = o_orderkey"), "left").join(suppliers, F.expr("l_suppkey = s_suppkey"), "left")
    outcome = (F.when(F.col("o_orderkey").isNull(), "no_order").when(F.col("o_orderdate").isNull(), "no_order_date")
               .when(F.col("c_custkey").isNull(), "no_customer").when(F.col("s_suppkey").isNull(), "no_supplier")
               .when(F.expr("NOT coalesce(c_nationkey = s_nationkey, false)"), "other_nation")
               .when(F.col("n_nationkey").isNull(), "no_nation").when(F.col("r_regionkey").isNull(), "no_region").otherwise("counted"))
    return joined.select(F.year("o_orderdate").alias("order_year"), outcome.alias("outcome"), *lines.columns)


def reconciled(outcomes: DataFrame) -> DataFrame:
    """Line outcomes added up: order_year, outcome, revenue, line_copies."""
    return totals(outcomes, ["order_year", "outcome"]).withColumnRenamed("total_records", "line_copies")


def supplier_local_revenue(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard Q5 per supplier: s_suppkey, n_name, revenue, total_records."""
    return _finish(local_totals(live, year, None, (), ("s_suppkey", "n_name")), ["s_suppkey", "n_name"])


def top_suppliers_per_nation(live: LiveTables, year: int = DEFAULT_YEAR, k: int = 3) -> DataFrame:
    """The k suppliers with most local revenue per nation, ties by supplier key.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per nation.
    """
    s = supplier_local_revenue(live, year)
    w = Window.partitionBy("n_name").orderBy(F.col("revenue").desc_nulls_last(), F.col("s_suppkey").asc())
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("n_name", F.col("rank").cast("int").alias("rank"), "s_suppkey", "revenue",
                         "total_records")


def avg_revenue_by_nation(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Mean line revenue per nation over the standard joined rows, each copy
    once, exact and rounded half-up: n_name, avg_revenue, total_records.

    The mean is computed in integers (revenue in 1/10000 units over copies) so
    that rounding happens once, on the exact quotient.
    """
    t = local_totals(live, year)
    units = (F.col("_rev") * F.lit(10000)).cast("decimal(38,0)")
    den = (F.col("_nn") * F.lit(100)).cast("decimal(38,0)")
    mag = F.abs(units)
    r = F.pmod(mag, den)
    q = (mag - r) / den  # exact: the remainder is taken off first
    cents = (q + F.when(r * 2 >= den, F.lit(1)).otherwise(F.lit(0))) * F.signum(units)
    avg = F.when(F.col("_nn") > 0, (cents / F.lit(100)).cast(MONEY))
    return t.select("n_name", avg.alias("avg_revenue"), F.col("_n").cast("long").alias("total_records"))


def ranked(df: DataFrame) -> DataFrame:
    """Add ``position``: 1 for the largest revenue, ties by name, null revenue last.

    The input is one row per nation, so the single ordered window is small.
    """
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("n_name").asc())
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def nation_revenue_ranking(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    r = ranked(q5_standard(live, year))
    return r.select("position", "n_name", "revenue", "total_records")


def report_statistics(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """One text line per nation: ``nationName: N, sumRevenue: 0.00, totalRecords: 0``."""
    q = q5_standard(live, year)
    rev = F.coalesce(money_text(F.col("revenue")), F.lit("null"))
    line = F.concat(F.lit("nationName: "), F.col("n_name"), F.lit(", sumRevenue: "), rev,
                    F.lit(", totalRecords: "), F.col("total_records").cast("string"))
    return q.select(line.alias("line"))


def report_ranking(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ranking as ``name, revenue`` lines, each distinct pair once, largest first."""
    r = nation_revenue_ranking(live, year).dropDuplicates(["n_name", "revenue"])
    rev = F.coalesce(money_text(F.col("revenue")), F.lit("null"))
    return r.select("position", F.concat(F.col("n_name"), F.lit(", "), rev).alias("line"))


def nation_pairs(live: LiveTables, year: int, match: str, region: str | None = None) -> DataFrame:
    """Q5 where a line pairs with *every* live supplier matched by nation.

    ``match='nation'`` pairs a line with the suppliers of its customer's
    nation; ``match='custkey'`` compares the customer key with the supplier's
    nation key.  Sales are summed per matching key and multiplied by the
    supplier count, which equals summing the fanned-out pairs.
    """
    s = sales(live, year)
    key = "c_nationkey" if match == "nation" else "c_custkey"
    pre = s.groupBy(F.col(key).cast("long").alias("_k")).agg(*_sums())
    sup = local_suppliers(live, region).groupBy(F.col("s_nationkey").cast("long").alias("_sk"),
                                                "n_name").agg(F.count(F.lit(1)).alias("_ns"))
    j = pre.join(sup, pre._k == sup._sk)
    t = j.groupBy("n_name").agg(F.sum(F.col("_rev") * F.col("_ns")).alias("_rev"),
                                F.sum(F.col("_n") * F.col("_ns")).alias("_n"))
    return _finish(t, ["n_name"])
