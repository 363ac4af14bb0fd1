"""Bounded-memory summaries: heavy hitters, weighted quantiles and
reproducible samples."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def misra_gries_fn(col: str, k: int):
    """Per-partition Misra-Gries summary with ``k`` counters.

    Each partition streams its Arrow batches through a dictionary of at most
    ``k`` counters plus one batch of new keys; when it grows past ``k`` the
    (k+1)-th largest count is subtracted from all counters and non-positive
    ones are dropped.  Every count is then an underestimate by at most
    (rows of the partition) / (k + 1).  A row with a null key carries the
    partition's total.  The function closes over plain values only.
    """
    def summarize(batches):
        counts: dict = {}
        total = 0
        for pdf in batches:
            vc = pdf[col].dropna().value_counts()
            total += int(vc.sum())
            for key, c in vc.items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {key: c - cut for key, c in counts.items() if c > cut}
        keys = list(counts) + [None]
        yield pd.DataFrame({"key": pd.array(keys, dtype="Int64"),
                            "count": pd.array(list(counts.values()) + [total], dtype="int64")})
    return summarize


def heavy_hitters(df: DataFrame, col: str, threshold: float, k: int | None = None) -> DataFrame:
    """Keys whose share of non-null ``col`` values is at least ``threshold``,
    estimated in one pass: ``key``, ``est_share``.

    Partition summaries are merged by adding counts, so each estimate is low
    by at most 1/(k+1) of all rows.  Keys are reported when their estimate
    reaches ``threshold - 1/(k+1)``: every key at the threshold is reported,
    and none below ``threshold - 2/(k+1)``.  Without ``k``, as many counters
    are kept as make the error a twentieth of the threshold.
    """
    k = k or math.ceil(20 / threshold)
    summaries = df.select(F.col(col).cast("long").alias(col)).mapInPandas(
        misra_gries_fn(col, k), "key long, count long")
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    total = merged.where(F.col("key").isNull()).select("count").first()
    total = (total[0] if total else 0) or 0
    if total == 0:
        return merged.limit(0).select("key", F.lit(0.0).alias("est_share"))
    est = F.col("count") / F.lit(float(total))
    return (merged.where(F.col("key").isNotNull())
            .where(est >= F.lit(threshold - 1.0 / (k + 1)))
            .select("key", est.alias("est_share")))


def hash_sample(df: DataFrame, cols: list[str], fraction: float, seed: int = 42) -> DataFrame:
    """Rows whose hash of ``cols`` falls in the first ``fraction`` of the
    hash range.  The choice depends only on the row's values, so a recomputed
    partition (after a lost executor) draws exactly the same sample."""
    h = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000))
    return df.where(h < F.lit(int(round(fraction * 1_000_000))))


def weighted_quantiles(df: DataFrame, group: str, value: str, weight: str,
                       probs: list[float], rel_width: float = 0.001) -> DataFrame:
    """Exact weighted quantiles per group in two bounded passes.

    For quantile q over a group's n weighted values the result is the value at
    rank ceil(q*n) in ascending order.  Pass one sums weights per
    logarithmic bucket of relative width ``rel_width`` (a bounded number of
    buckets per group) and finds, by running sums, the bucket holding the
    target rank.  Pass two reads only the rows of those buckets and walks their
    distinct values to the exact rank.  Output: group, q, v.
    """
    base = df.where(F.col(value).isNotNull() & (F.col(weight) > 0))
    ln = math.log1p(rel_width)
    v = F.col(value).cast("double")
    bucket = F.when(v > 0, F.floor(F.log(v) / F.lit(ln))).otherwise(F.lit(-(10 ** 9))).cast("long")
    b = base.select(group, value, weight, bucket.alias("_b"))
    hist = b.groupBy(group, "_b").agg(F.sum(weight).alias("_n"))
    wg = Window.partitionBy(group).orderBy("_b")
    hist = (hist.withColumn("_cum", F.sum("_n").over(wg.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_tot", F.sum("_n").over(Window.partitionBy(group))))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q")
    target = hist.select("*", qs).withColumn("_rank", F.ceil(F.col("q") * F.col("_tot")))
    target = target.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_n") < F.col("_rank")))
    target = target.select(group, "_b", "q", "_rank", (F.col("_cum") - F.col("_n")).alias("_before"))
    inside = b.join(target, [group, "_b"]).groupBy(group, "q", "_rank", "_before", value).agg(
        F.sum(weight).alias("_n"))
    wv = Window.partitionBy(group, "q").orderBy(value)
    inside = inside.withColumn("_cum", F.col("_before") + F.sum("_n").over(
        wv.rowsBetween(Window.unboundedPreceding, 0)))
    hit = inside.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_n") < F.col("_rank")))
    return hit.select(group, "q", F.col(value).alias("v"))
