"""Seq chunks: split a change log into consecutive log-position ranges.

Order-dependent rules (which change is admitted, how many copies of a row are
live) are window scans per key in ``seq`` order.  A log is shuffled once, by key,
over as many tasks as its size asks for.  A single hot key could hold a large
share of a log, though, and a window over it would run in one task.  When a key
has more than ``rows_per_chunk`` rows, and for rules over the whole log, the
scan is therefore partitioned by (key, chunk), where a chunk is a range of log
positions holding about that many rows of the whole log.  A small per-chunk
summary then carries each key's running state from one chunk into the next.

Chunk bounds come from approximate quantiles of ``seq`` (one bounded-memory
pass over one column) and are looked up with a binary search in the JVM.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 4_000_000
#: Rows that a task scans when a log is dealt by key.
ROWS_PER_TASK = 100_000
CHUNK = "_chunk"


def deal(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Shuffle ``rows`` by ``key``; the number of tasks grows with ``n_rows``, not the rows of each."""
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(key)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, math.ceil(n_rows / ROWS_PER_TASK)), key)


def chunk_bounds(log: DataFrame, rows_per_chunk: int | None = None,
                 n_rows: int | None = None, key: str | None = None) -> list[float]:
    """Inner chunk boundaries of ``seq``; an empty list means one chunk.

    ``n_rows`` (an upper bound on the log's rows) saves counting the log. A log
    scanned by ``key`` is one chunk unless a key has more rows than a chunk.
    """
    rows_per_chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    n = log.count() if n_rows is None else n_rows
    n_chunks = math.ceil(n / rows_per_chunk) if n else 1
    if n_chunks <= 1:
        return []
    if key is not None and log.groupBy(key).count().agg(F.max("count")).first()[0] <= rows_per_chunk:
        return []
    probs = [i / n_chunks for i in range(1, n_chunks)]
    rel_err = min(0.01, 0.25 / n_chunks)
    cuts = log.approxQuantile("seq", probs, rel_err)
    return sorted(set(cuts))


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several frames in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("k"), "n") for k, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["k"]: r["n"] for r in out.collect()}


def with_chunk(df: DataFrame, bounds: list[float]) -> DataFrame:
    """Add the chunk number, non-decreasing in ``seq``."""
    if not bounds:
        return df.withColumn(CHUNK, F.lit(0).cast("int"))
    splits = [-math.inf] + list(bounds) + [math.inf]
    tmp = "_seq_d"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=CHUNK)
    out = b.transform(df.withColumn(tmp, F.col("seq").cast("double")))
    return out.withColumn(CHUNK, F.col(CHUNK).cast("int")).drop(tmp)


def _carry_join(df: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    on = [df[c].eqNullSafe(carry[c]) for c in keys + [CHUNK]]
    out = df.join(carry, on, "left")
    return out.drop(*[carry[c] for c in keys + [CHUNK]])


def previous_value(df: DataFrame, keys: list[str], value: str, out: str,
                   chunked: bool, order: str = "seq") -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows of the same
    ``keys`` (by ``order``).  ``df`` carries the chunk column."""
    w = Window.partitionBy(*keys, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    if not chunked:
        return df
    tmp = f"_{out}_carry"
    summary = df.groupBy(*keys, CHUNK).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_lastv"))
    wk = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, CHUNK, F.last("_lastv", ignorenulls=True).over(wk).alias(tmp))
    df = _carry_join(df, carry, keys)
    return df.withColumn(out, F.coalesce(out, tmp)).drop(tmp)


def next_value(df: DataFrame, keys: list[str], value: str, out: str,
               chunked: bool, order: str = "seq") -> DataFrame:
    """Add ``out``: the first non-null ``value`` among later rows of the same
    ``keys`` (by ``order``).  ``df`` carries the chunk column."""
    w = Window.partitionBy(*keys, CHUNK).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    df = df.withColumn(out, F.first(value, ignorenulls=True).over(w))
    if not chunked:
        return df
    tmp = f"_{out}_carry"
    summary = df.groupBy(*keys, CHUNK).agg(
        F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_firstv"))
    wk = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(*keys, CHUNK, F.first("_firstv", ignorenulls=True).over(wk).alias(tmp))
    df = _carry_join(df, carry, keys)
    return df.withColumn(out, F.coalesce(out, tmp)).drop(tmp)


def running_number(df: DataFrame, keys: list[str], out: str, chunked: bool, order: str = "seq") -> DataFrame:
    """Add ``out``: 1, 2, ... over the rows of the same ``keys`` (nulls equal
    nulls) by ``order``.  ``df`` carries the chunk column."""
    df = df.withColumn(out, F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(order)).cast("long"))
    if not chunked:
        return df
    wk = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    df = _carry_join(df, counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(wk), F.lit(0)).alias("_before")), keys)
    return df.withColumn(out, F.col(out) + F.col("_before")).drop("_before")


def running_max_before(df: DataFrame, value: str, out: str, chunked: bool,
                       order: str = "seq") -> DataFrame:
    """Add ``out``: the largest ``value`` among all earlier rows of the whole
    frame.  Each chunk is one window partition; chunk maxima carry forward."""
    w = Window.partitionBy(CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(out, F.max(value).over(w))
    if not chunked:
        return df
    tmp = f"_{out}_carry"
    summary = df.groupBy(CHUNK).agg(F.max(value).alias("_m"))
    wk = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(CHUNK, F.max("_m").over(wk).alias(tmp))  # one row per chunk
    df = df.join(carry, CHUNK, "left")
    return df.withColumn(out, F.greatest(out, tmp)).drop(tmp)
