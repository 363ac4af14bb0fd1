"""Write token ids in training order, as shards of fixed-size records.

Texts are tokenised and packed into sequences of equal length. A keyed
permutation gives every sequence its place in the whole training run, so
shards read front to back are already shuffled, and a run can resume at any
place by arithmetic alone.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.hashing import mixed
from ebbflow.llm.staging import documents, staged

#: How the rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..size-1: a Feistel network over the next even
    number of bits, walked on until the value falls below ``size``."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mixed(right + mixed(np.uint64([key * ROUNDS + turn + 1]))) & mask)
        out[walking] = (left << half) | right
        walking = out >= size
    return out.astype(np.int64)


def _packed(ranks: bytes, length: int):
    """Token ids of a task's texts, one after another, cut every ``length`` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        end = len(merges)
        rest = np.empty(0, "<u2")

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in ids.reshape(-1, length)], pa.binary())], ["tokens"])
        for batch in batches:
            ids = [np.array([*coder.encode_ordinary(text), end], "<u2") for text in batch["text"].to_pylist() if text]
            rest = np.concatenate([rest, *ids])
            whole = len(rest) - len(rest) % length
            yield cut(rest[:whole])
            rest = rest[whole:]
        if len(rest):
            yield cut(np.concatenate([rest, np.full(length - len(rest), end, "<u2")]))
    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted sequences to one row a shard."""
    shard, first, parts = None, 0, []

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int64()), "first_slot": pa.array([first], pa.int64()),
            "n_sequences": pa.array([len(parts)], pa.int64()), "content": pa.array([b"".join(parts)], pa.binary())})
    for batch in batches:
        for of, slot, tokens in zip(*(batch[c].to_pylist() for c in ("shard", "slot", "tokens")), strict=True):
            if of != shard:
                if parts:
                    yield row()
                shard, first, parts = of, slot, []
            parts.append(tokens)
    if parts:
        yield row()


def training_shards(docs: DataFrame, ranks_file: str, length: int = 512, per_shard: int = 4096, key: int = 29) -> DataFrame:
    """Tokenise ``docs`` (text) and lay the sequences out in training order.

    ``ranks_file`` holds a byte-level vocabulary of at most 65,535 tokens; the
    id after its last ends each text and pads the last sequence of a task.
    Returns a row per shard: shard, first_slot, n_sequences and content, which
    holds n_sequences records of 2 * length bytes (little-endian ids). Null
    and empty texts give no tokens; no tokens give no shards.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    packed = staged(docs.select("text").mapInArrow(_packed(ranks, length), "tokens binary"), "sequences")
    places = packed.select("tokens", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    counts = places.groupBy("file").count()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = staged(counts.select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"), "count"), "sequence-files")
    total = firsts.agg(F.sum("count")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = -(-total // per_shard)
    rows = (places.join(firsts, "file").select("tokens", slot(F.col("first") + F.col("row")).alias("slot"))
            .withColumn("shard", F.expr(f"slot div {per_shard}"))
            .repartitionById(tasks, F.expr(f"cast(shard * {tasks} div {max(1, shards)} AS int)"))
            .sortWithinPartitions("slot"))
    return rows.mapInArrow(_joined, "shard long, first_slot long, n_sequences long, content binary")


def sequences_from(shards: DataFrame, slot: int, length: int = 512) -> DataFrame:
    """The sequences from place ``slot`` on: slot and tokens, as training reads them."""
    stride = 2 * length
    return (shards.where(F.col("first_slot") + F.col("n_sequences") > slot)
            .select("content", F.explode(F.expr("sequence(first_slot, first_slot + n_sequences - 1)")).alias("slot"), "first_slot")
            .where(F.col("slot") >= slot)
            .select("slot", F.expr(f"substring(content, cast((slot - first_slot) * {stride} + 1 AS int), {stride})").alias("tokens")))


def tokenise_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table as shards of token ids."""
    return training_shards(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
