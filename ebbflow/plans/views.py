"""The revenue view over time: as of a log position, epoch by epoch with
state carried forward, its change feed, compacted bases and current tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import in_year, line_revenue, weight
from ..operators.admission import live_rows
from ..sources.logs import LINEITEM, LOG_NAMES, SPECS
from .live import QUERY_COLUMNS, LiveTables, live_tables
from .q5 import q5_standard


def last_position(logs: dict[str, DataFrame]) -> int | None:
    """The largest seq over the given logs (one small aggregate)."""
    parts = [logs[n].agg(F.max("seq").alias("m")) for n in logs]
    return reduce(DataFrame.unionByName, parts).agg(F.max("m")).first()[0]


def first_position(logs: dict[str, DataFrame]) -> int | None:
    parts = [logs[n].agg(F.min("seq").alias("m")) for n in logs]
    return reduce(DataFrame.unionByName, parts).agg(F.min("m")).first()[0]


def even_cuts(logs: dict[str, DataFrame], k: int = 4) -> list[int]:
    """k cut points spread evenly over the log positions, the last one at the end."""
    lo, hi = first_position(logs), last_position(logs)
    if lo is None:
        return []
    return [lo + (hi - lo) * i // k for i in range(1, k + 1)]


def revenue_view_as_of(logs: dict[str, DataFrame], as_of: int | None, year: int = 1994,
                       rows_per_chunk: int | None = None) -> DataFrame:
    """Standard Q5 on the live rows at log position ``as_of``."""
    return q5_standard(live_tables(logs, as_of, rows_per_chunk), year)


def write_base(spark: SparkSession, live: LiveTables, path: str) -> LiveTables:
    """Write the live rows of the six tables under ``path`` and read them back,
    so later steps start from the stored base instead of the whole history."""
    out = {}
    for name in LOG_NAMES:
        attr = SPECS[name].tag
        df = getattr(live, attr)
        p = os.path.join(path, name)
        df.write.mode("overwrite").parquet(p)
        out[attr] = spark.read.parquet(p)
    return LiveTables(**out)


def advance(logs: dict[str, DataFrame], base: LiveTables | None, base_seq: int | None,
            to_seq: int, rows_per_chunk: int | None = None, all_columns: bool = False) -> LiveTables:
    """Live rows at ``to_seq`` from a base at ``base_seq`` plus the changes in
    between (from nothing when ``base`` is None)."""
    out = {}
    for name in LOG_NAMES:
        spec = SPECS[name]
        b = getattr(base, spec.tag) if base is not None else None
        cols = None if all_columns else QUERY_COLUMNS.get(name)
        out[spec.tag] = live_rows(logs[name], spec, to_seq, rows_per_chunk, b, base_seq, columns=cols)
    return LiveTables(**out)


def revenue_view_epochs(spark: SparkSession, logs: dict[str, DataFrame], cuts: list[int], work_dir: str,
                        year: int = 1994, rows_per_chunk: int | None = None) -> DataFrame:
    """Standard Q5 after each cut point, tagged epoch 1..k.

    Each epoch starts from the previous epoch's stored live rows and reads only
    the changes since, so the lineage of epoch k never reaches back to the
    start of the log.
    """
    views, base, base_seq = [], None, None
    for i, cut in enumerate(cuts, start=1):
        live = advance(logs, base, base_seq, cut, rows_per_chunk)
        live = write_base(spark, live, os.path.join(work_dir, f"epoch={i}"))
        views.append(q5_standard(live, year).withColumn("epoch", F.lit(i)))
        base, base_seq = live, cut
    if not views:
        return spark.createDataFrame([], "epoch int, n_name string, revenue decimal(38,2), total_records bigint")
    out = reduce(DataFrame.unionByName, views)
    return out.select(F.col("epoch").cast("int"), "n_name", "revenue", "total_records")


def view_change_feed(epochs: DataFrame, n_epochs: int) -> DataFrame:
    """Nations whose (revenue, total_records) changed from one epoch to the
    next, epoch 0 being the empty view: epoch, n_name, old/new revenue and records."""
    cur = epochs.select("epoch", "n_name", F.col("revenue").alias("new_revenue"),
                        F.col("total_records").alias("new_records"))
    prev = epochs.where(F.col("epoch") < n_epochs).select(
        (F.col("epoch") + 1).alias("epoch"), "n_name", F.col("revenue").alias("old_revenue"),
        F.col("total_records").alias("old_records"))
    j = cur.join(prev, ["epoch", "n_name"], "full_outer")
    changed = ~(F.col("old_revenue").eqNullSafe(F.col("new_revenue"))
                & F.col("old_records").eqNullSafe(F.col("new_records")))
    return j.where(changed).select(F.col("epoch").cast("int"), "n_name", "old_revenue", "new_revenue",
                                   "old_records", "new_records")


def snapshot_compaction(spark: SparkSession, logs: dict[str, DataFrame], work_dir: str,
                        as_of: int | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """Write each log's live rows at ``as_of`` (default: the last position) as a
    base table and report table_name, live_rows, last_seq per log."""
    if as_of is None:
        as_of = last_position(logs)
    live = write_base(spark, advance(logs, None, None, as_of, rows_per_chunk, all_columns=True), work_dir)
    parts = []
    for name in LOG_NAMES:
        spec = SPECS[name]
        df = getattr(live, spec.tag)
        n = df.agg(F.sum("copies")) if not spec.keyed else df.agg(F.count(F.lit(1)))
        last = logs[name].where(F.col("seq") <= F.lit(as_of)).agg(F.max("seq").alias("last_seq"))
        row = n.select(F.coalesce(F.col(n.columns[0]), F.lit(0)).cast("long").alias("live_rows"))
        parts.append(last.where(F.col("last_seq").isNotNull()).join(row.withColumn("table_name", F.lit(name)))
                     .select("table_name", "live_rows", "last_seq"))
    return reduce(DataFrame.unionByName, parts)


class CurrentTable:
    """A stored table of the live rows of a keyed log, kept by merging batches.

    Keys are dealt over ``buckets``. A merge writes a new version of those
    buckets alone that the batch touches, with what can still matter of every
    key's history, its last delete and the inserts after it. Appending to the
    ``versions`` table then commits it. The live row is the earliest insert
    after the last delete, so batches may come in any order, and a replayed
    batch changes nothing.
    Earlier versions stay for readers that have begun with them. Only Spark
    readers and writers touch the folder, so it may live on any cluster file
    system.
    """

    def __init__(self, spark: SparkSession, path: str, spec, buckets: int = 64):
        self.spark, self.path, self.spec, self.buckets = spark, path.rstrip("/"), spec, buckets

    def _versions(self) -> tuple[dict[int, int], int, int | None]:
        """The current version of each bucket, the last version and the largest position applied."""
        try:
            versions = self.spark.read.parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}, 0, None
        current = versions.groupBy("bucket").agg(F.max("version").alias("version"), F.max("applied").alias("applied")).collect()
        return ({r["bucket"]: r["version"] for r in current}, max(r["version"] for r in current), max(r["applied"] for r in current))

    def _stored(self, current: dict[int, int]) -> DataFrame:
        columns = ["seq", "op", *self.spec.column_names]
        paths = [f"{self.path}/version={v}/bucket={b}" for b, v in current.items()]
        reader = self.spark.read.schema(f"seq bigint, op string, {self.spec.ddl}").option("basePath", self.path)
        return reader.parquet(*paths).select(columns)

    def read(self) -> tuple[DataFrame | None, int | None]:
        current, _, applied = self._versions()
        return (live_rows(self._stored(current), self.spec) if current else None), applied

    def merge(self, changes: DataFrame) -> list[int]:
        """Apply a batch of changes; returns the buckets written."""
        bucket = F.pmod(F.xxhash64(self.spec.key), F.lit(self.buckets)).cast("int")
        changes = changes.select("seq", "op", *self.spec.column_names)
        batch = changes.agg(F.max("seq").alias("top"), F.collect_set(bucket).alias("touched")).first()
        if batch["top"] is None:
            return []
        current, version, _ = self._versions()
        stored = {b: current[b] for b in batch["touched"] if b in current}
        if stored:
            changes = self._stored(stored).unionByName(changes)
        ended = changes.where("op = '-'").groupBy(F.col(self.spec.key).alias("_key")).agg(F.max("seq").alias("_ended"))
        kept = (changes.join(ended, F.col(self.spec.key) == F.col("_key"), "left")
                .where("_ended IS NULL OR seq >= _ended").drop("_key", "_ended").distinct())
        kept.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.path}/version={version + 1}")
        done = [(b, version + 1, batch["top"]) for b in sorted(batch["touched"])]
        self.spark.createDataFrame(done, "bucket int, version int, applied long").coalesce(1).write.mode("append").parquet(
            f"{self.path}/versions")
        return [b for b, _, _ in done]


def current_table(log: DataFrame, spec, as_of: int | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """The live rows of a keyed log: seq of the admitting insert and its values."""
    return live_rows(log, spec, as_of, rows_per_chunk)


def net_revenue_unguarded(logs: dict[str, DataFrame], year: int = 1994) -> DataFrame:
    """Net Q5 revenue per nation by pure change counting.

    Every change row weighs +1 or -1 and a joined combination weighs the
    product of its rows' weights.  Each log is first summed to its net weight
    per join-relevant values (eager aggregation), so inserts and deletes of
    the same values cancel before any join and only net weights are joined.
    """
    def w(_=None):
        return weight("op")

    r = logs["region_changes"].groupBy("r_regionkey").agg(F.sum(w()).alias("wr"))
    n = logs["nation_changes"].groupBy("n_nationkey", "n_name", "n_regionkey").agg(F.sum(w()).alias("wn"))
    s = logs["supplier_changes"].groupBy("s_suppkey", "s_nationkey").agg(F.sum(w()).alias("ws"))
    c = logs["customer_changes"].groupBy("c_custkey", "c_nationkey").agg(F.sum(w()).alias("wc"))
    o = (logs["order_changes"].where(in_year("o_orderdate", year))
         .groupBy("o_orderkey", "o_custkey").agg(F.sum(w()).alias("wo")))
    li = (logs["lineitem_changes"]
          .groupBy("l_orderkey", "l_suppkey")
          .agg(F.sum(w() * line_revenue()).alias("rl"), F.sum(w()).alias("wl")))
    geo = (n.join(r, n.n_regionkey == r.r_regionkey)
           .select("n_nationkey", "n_name", (F.col("wn") * F.col("wr")).alias("wg")))
    sup = s.join(geo, s.s_nationkey == geo.n_nationkey).select(
        "s_suppkey", "s_nationkey", "n_name", (F.col("ws") * F.col("wg")).alias("wsg"))
    co = o.join(c, o.o_custkey == c.c_custkey).select(
        "o_orderkey", "c_nationkey", (F.col("wo") * F.col("wc")).alias("wco"))
    sales = li.join(co, li.l_orderkey == co.o_orderkey).groupBy("l_suppkey", "c_nationkey").agg(
        F.sum(F.col("rl") * F.col("wco")).alias("rs"), F.sum(F.col("wl") * F.col("wco")).alias("ws2"))
    j = sales.join(sup, (sales.l_suppkey == sup.s_suppkey) & (sales.c_nationkey == sup.s_nationkey))
    return j.groupBy("n_name").agg(
        F.sum(F.col("rs") * F.col("wsg")).cast("decimal(38,4)").alias("net_revenue"),
        F.sum(F.col("ws2") * F.col("wsg")).cast("long").alias("net_records"))
