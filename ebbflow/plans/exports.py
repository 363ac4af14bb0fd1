"""Net changes between two log positions, for copies of the tables kept elsewhere."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.admission import live_rows
from ..operators.scan import row_counts
from ..sources.logs import SPECS, LogSpec
from .views import first_position, last_position


def net_changes(log: DataFrame, spec: LogSpec, start: int, end: int, n_rows: int | None = None) -> DataFrame:
    """What turns the live rows at ``start`` into those at ``end``: op, the
    log's own columns and copies, one row per distinct row (nulls equal nulls).

    Only keys that changed in between can differ, so the rest of the log is left
    out before the admission rules are applied.
    """
    key = spec.column_names[0]
    touched = log.where((F.col("seq") > start) & (F.col("seq") <= end)).select(F.col(key).alias("_touched")).distinct()
    log = log.join(touched, F.col(key) == F.col("_touched"), "left_semi")

    def live(position: int, sign: int) -> DataFrame:
        copies = F.lit(1) if spec.keyed else F.col("copies")
        return live_rows(log, spec, position, n_rows=n_rows).select(*spec.column_names, (copies * sign).cast("long").alias("n"))
    net = live(end, 1).unionByName(live(start, -1)).groupBy(*spec.column_names).agg(F.sum("n").alias("n")).where("n != 0")
    return net.select(F.when(F.col("n") > 0, "+").otherwise("-").alias("op"), *spec.column_names, F.abs("n").alias("copies"))


def last_export(spark: SparkSession, path: str) -> int | None:
    """The position that the exports under ``path`` have reached."""
    try:
        return spark.read.schema("end long").parquet(f"{path}/exports").agg(F.max("end")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def export_changes(spark: SparkSession, logs: dict[str, DataFrame], path: str, start: int | None = None,
                   end: int | None = None) -> DataFrame:
    """Write each log's net changes under ``path`` and count them per key:
    table_name, row_key, removed, added.

    The export begins where the last one under ``path`` ended (the first one in
    the middle of the logs) and reaches to their end, unless told otherwise. It
    counts as done once its row in ``exports`` names its folder and positions,
    so an export that was broken off is made again, in a folder of its own.
    """
    end = last_position(logs) or 0 if end is None else end
    if start is None:
        start = last_export(spark, path)
    if start is None:
        start = ((first_position(logs) or 0) + end) // 2
    folder, sizes, counts = f"changes-{uuid.uuid4().hex}", row_counts(logs), []
    for name, spec in SPECS.items():
        changes = net_changes(logs[name], spec, start, end, sizes[name])
        changes.write.parquet(f"{path}/{folder}/{name}")
        stored = spark.read.schema(changes.schema).parquet(f"{path}/{folder}/{name}")
        sums = [F.sum(F.when(F.col("op") == op, F.col("copies")).otherwise(0)).alias(to) for op, to in (("-", "removed"), ("+", "added"))]
        counts.append(stored.groupBy(F.col(spec.column_names[0]).cast("long").alias("row_key")).agg(*sums)
                      .select(F.lit(name).alias("table_name"), "row_key", "removed", "added"))
    done = spark.range(1).select(F.lit(folder).alias("folder"), F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end"))
    done.coalesce(1).write.mode("append").parquet(f"{path}/exports")
    return reduce(DataFrame.unionByName, counts)
