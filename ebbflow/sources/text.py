"""Plain text change feeds: files of ``op|tag|...`` lines.

``read_text_feed`` numbers lines in file order (files by path, then position
in the file) without a global sort: every input split counts its lines, a
small window over the splits turns counts into offsets, and each line's id is
its split's offset plus its position inside the split.  Split planning and
row positions are deterministic, so a recomputed partition gets the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (line_no, line); the first line is 1."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"))
    splits = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    j = raw.join(splits.select("_file", "_block", "_first", "_offset"), ["_file", "_block"])
    return j.select((F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"), "line")
