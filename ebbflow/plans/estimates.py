"""Estimates over the standard Q5 joined rows and the line-item log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.approx import hash_sample, heavy_hitters, weighted_quantiles
from .live import LiveTables
from .q5 import DEFAULT_YEAR, local_suppliers, local_totals, sales


def approx_distinct_customers_by_nation(live: LiveTables, year: int = DEFAULT_YEAR,
                                        rel_err: float = 0.01) -> DataFrame:
    """Distinct customers per nation among the standard joined rows, by
    HyperLogLog++: n_name, est_customers.

    Two sketches (relative standard deviation ``rel_err`` each, 16 KB per
    nation and task at 1%) read the customer key under two encodings, so their
    registers come from unrelated hashes; the estimate is the larger of the two.
    For small nations, where a 5% bound leaves no room for error, a count is
    low only when two customers share a register, and that now has to happen
    in both sketches at once.  Sales are first reduced to one row per
    (supplier, nation, customer), so the sketches see each customer once per
    supplier.
    """
    t = local_totals(live, year, None, [("c_custkey", F.col("c_custkey"))], ("n_name", "c_custkey"))
    other = F.concat(F.lit("customer:"), F.col("c_custkey").cast("string"))
    return t.groupBy("n_name").agg(
        F.greatest(F.approx_count_distinct("c_custkey", rel_err),
                   F.approx_count_distinct(other, rel_err)).cast("double").alias("est_customers"))


def local_lines(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard joined rows at line level: n_name, revenue, copies."""
    s = sales(live, year)
    sup = local_suppliers(live)
    j = s.join(sup, (s.l_suppkey == sup.s_suppkey) & (s.c_nationkey == sup.s_nationkey))
    return j.select("n_name", "revenue", "copies")


def approx_line_revenue_quantiles(live: LiveTables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Median and 90th percentile of line revenue per nation, each line copy
    counting once: n_name, p50, p90."""
    q = weighted_quantiles(local_lines(live, year), "n_name", "revenue", "copies", [0.5, 0.9])
    return q.groupBy("n_name").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("v"))).cast("double").alias("p50"),
        F.max(F.when(F.col("q") == 0.9, F.col("v"))).cast("double").alias("p90"))


def approx_hot_suppliers(lineitem_log: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Suppliers with at least ``threshold`` of all line-item change rows,
    estimated in one bounded-memory pass: l_suppkey, est_share."""
    hh = heavy_hitters(lineitem_log, "l_suppkey", threshold)
    return hh.select(F.col("key").alias("l_suppkey"), "est_share")


def sampled_revenue_by_nation(live: LiveTables, year: int = DEFAULT_YEAR, fraction: float = 0.1,
                              seed: int = 42, z: float = 1.96) -> DataFrame:
    """Standard Q5 revenue per nation estimated from a sample of the live line
    rows, with a normal-approximation confidence interval.

    Each distinct live line row is kept with probability ``fraction``
    (Bernoulli by hash of the row).  The Horvitz-Thompson estimate is the
    sample sum over ``fraction``; its variance is (1 - f) / f^2 times the sum
    of squared sampled values.  Output: n_name, est_revenue, ci_low,
    ci_high, sampled_rows.
    """
    ident = [c for c in live.lineitem.columns if c != "copies"]
    sampled = LiveTables(live.region, live.nation, live.supplier, live.customer, live.orders,
                         hash_sample(live.lineitem, ident, fraction, seed))
    rows = local_lines(sampled, year).where(F.col("revenue").isNotNull())
    y = (F.col("revenue") * F.col("copies")).cast("double")
    agg = rows.groupBy("n_name").agg(F.sum(y).alias("_s"), F.sum(y * y).alias("_ss"),
                                     F.count(F.lit(1)).alias("sampled_rows"))
    est = F.col("_s") / F.lit(fraction)
    half = F.lit(z) * F.sqrt(F.col("_ss") * F.lit((1 - fraction) / fraction ** 2))
    return agg.select("n_name", est.alias("est_revenue"), (est - half).alias("ci_low"),
                      (est + half).alias("ci_high"), F.col("sampled_rows").cast("long"))
