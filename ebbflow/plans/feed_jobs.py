"""Jobs over the raw text change feed: ingest into typed tables with a
quarantine, and revenue per nation straight from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import feed as fd
from ..sources.logs import BY_TAG
from ..sources.sinks import write_result_lines
from .live import live_tables
from .q5 import nation_pairs, q5_standard


def stage_feed(spark: SparkSession, feed: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Parse and check the feed once and store it partitioned by tag, so that
    each typed table reads only its own partition.  Lines with an unknown tag
    are not stored."""
    parsed = fd.parse_feed(feed)
    if strict:
        parsed = fd.strict(parsed)
    parsed = parsed.where("status <> 'dropped'")
    parsed.write.mode("overwrite").partitionBy("tag").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def route_feed(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Store the lines of the six known tags partitioned by tag, and lines with
    too few fields to have one apart; return the routed lines: line_id, tag."""
    parsed = fd.parse_feed(feed)
    lines = parsed.where(F.col("tag").isin(*fd.TAGS)).select("line_id", "line", "tag")
    lines.write.mode("overwrite").partitionBy("tag").parquet(f"{path}/routed")
    fd.quarantine(parsed.where("tag IS NULL")).write.mode("overwrite").parquet(f"{path}/rejects")
    return spark.read.schema(lines.schema).parquet(f"{path}/routed").select("line_id", "tag")


def ingest_feed(spark: SparkSession, feed: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write six typed change tables (line_id, w, columns) and a reject table
    (line_id, tag, reason, line) under ``out_dir``; return counts per table.

    Every output is written with overwrite, so a rerun over the same input
    rewrites identical tables.
    """
    staged = stage_feed(spark, feed, f"{out_dir}/routed", strict)
    for tag in BY_TAG:
        fd.typed(staged, tag).write.mode("overwrite").parquet(f"{out_dir}/{tag}")
    fd.quarantine(staged).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return fd.ingest_counts(staged)


def ingest_table(spark: SparkSession, feed: DataFrame, tag: str, path: str) -> DataFrame:
    """Write the typed change table of one tag alone and read it back."""
    table = fd.typed(fd.parse_feed(feed), tag)
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def feed_logs(staged: DataFrame) -> dict[str, DataFrame]:
    """The staged feed as six change logs ordered by line id."""
    return {BY_TAG[t].name: fd.as_change_log(fd.typed(staged, t), t) for t in BY_TAG}


def feed_revenue(spark: SparkSession, feed: DataFrame, work_dir: str, year: int = 1994,
                 match: str = "standard") -> DataFrame:
    """Revenue per nation from the text feed: validate, type, admit with the
    line id as order, join net of deletes; write ``(name,revenue,count)`` lines.
    The typed tables and the rejected lines stay in ``work_dir`` too.

    ``match='standard'`` is standard Q5 (the line's supplier must be in the
    customer's nation); ``match='nation'`` pairs a line with every live
    supplier of its customer's nation.
    """
    ingest_feed(spark, feed, work_dir)
    logs = {spec.name: fd.as_change_log(spark.read.schema(f"line_id long, w int, {spec.ddl}").parquet(f"{work_dir}/{tag}"), tag)
            for tag, spec in BY_TAG.items()}
    live = live_tables(logs)
    result = q5_standard(live, year) if match == "standard" else nation_pairs(live, year, "nation")
    result.write.mode("overwrite").parquet(f"{work_dir}/revenue")
    result = spark.read.schema(result.schema).parquet(f"{work_dir}/revenue")
    write_result_lines(result, f"{work_dir}/result")
    return result
