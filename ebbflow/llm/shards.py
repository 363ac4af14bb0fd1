"""Shuffle a corpus that is larger than memory into training shards.

Two passes. The first scatters rows by seeded hashes into buckets that fit in
a task's memory; the second shuffles each bucket (Fisher-Yates) and writes it,
so a shard reads as one random order of its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.staging import documents
from ebbflow.session import job_dir

ROW_OVERHEAD = 16


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard with the highest seeded hash for ``key``.

    Only the key and the number of shards decide, and one more shard takes
    rows only into itself.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda i: F.struct(F.xxhash64(key, i, F.lit(seed)).alias("draw"), i.alias("shard")))
    return F.array_max(draws)["shard"]


def _shuffle_bucket(seed: int):
    def shuffled(key, rows: pa.Table, places: pa.Table) -> pa.Table:
        shard, bucket = (k.as_py() for k in key)
        # Rows arrive in any order; a repeated task must draw the same one.
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = np.arange(rows.num_rows)
        np.random.default_rng((seed, shard, bucket)).shuffle(order)
        first = places["first_slot"][0].as_py()
        slots = pa.array(np.arange(first, first + rows.num_rows, dtype=np.int64))
        return rows.take(pa.array(order)).drop_columns(["bucket"]).append_column("slot", slots)
    return shuffled


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 17,
                 bucket_bytes: int = 32 << 20) -> DataFrame:
    """Shuffle ``docs`` (doc_id, text) into ``path``/shard=N and read the shards back.

    Returns doc_id, text, size (UTF-8 bytes plus a fixed overhead), grown_shard
    (where the row would lie with one more shard), slot (its place in the
    shard, from 0 without gaps) and shard. A null text counts no bytes. Equal
    rows all stay; doc_id should tell rows apart, as rows that share one share
    a bucket too. An empty table gives no shards.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD
    rows = docs.select("doc_id", "text", size.alias("size"), shard_of(F.col("doc_id"), shards, seed).alias("shard"),
                       shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"))
    heaviest = rows.groupBy("shard").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0] or 0
    buckets = 1 + heaviest // bucket_bytes
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(buckets)).cast("int"))
    counts = rows.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    schema = rows.drop("bucket").schema.add("slot", "long")
    shuffled = (rows.groupBy("shard", "bucket").cogroup(places.groupBy("shard", "bucket"))
                .applyInArrow(_shuffle_bucket(seed), schema))
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    columns = [f for f in schema if f.name != "shard"] + [schema["shard"]]
    return docs.sparkSession.read.schema(type(schema)(columns)).parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document went, read back from the 40 written shards."""
    shards = write_shards(documents(spark, data_dir), job_dir(spark, "shards"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return shards.select("doc_id", "size", crc.alias("text_crc32"), F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")
