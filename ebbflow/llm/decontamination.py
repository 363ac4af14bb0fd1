"""Find benchmark passages in training documents.

Winnowing: of every few consecutive runs of words a text keeps the smallest
hash as a fingerprint, so two texts that share a long enough passage share a
fingerprint. Where a document has a fingerprint of the benchmark, the hit is
extended to the whole windows of words around it, and these are joined with
the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ebbflow.llm.hashing import mixed, run_hashes, word_hashes
from ebbflow.llm.staging import documents, staged

#: Bits of the filter that holds the benchmark's fingerprints: 2 MiB, however
#: large the benchmark. A fuller filter only lets more windows reach the join.
FILTER_BITS = 1 << 24
#: Digits, lower-case letters and all bytes of non-ASCII characters make words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def gram_length(window: int) -> int:
    """Words in a fingerprint for windows of ``window`` words."""
    return window // 2 + 1


def fingerprints(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the smallest run hash in every window of words."""
    grams = run_hashes(hashes, gram_length(window))
    spread = window - gram_length(window) + 1
    if len(grams) < spread:
        return np.empty(0, np.int64), grams[:0]
    views = np.lib.stride_tricks.sliding_window_view(grams, spread)
    at = np.unique(np.arange(len(views)) + views.argmin(axis=1))
    return at, grams[at]


def _benchmark_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                hashes = word_hashes(words(text.as_py()))
                length = min(window, len(hashes))
                if length:
                    whole = np.unique(run_hashes(hashes, length)).view(np.int64)
                    marks = (np.unique(fingerprints(hashes, length)[1]) % np.uint64(FILTER_BITS)).astype(np.int64)
                    yield pa.RecordBatch.from_pylist(
                        [{"item_id": item.as_py(), "length": length, "windows": whole, "marks": marks}],
                        pa.schema([("item_id", pa.string()), ("length", pa.int32()),
                                   ("windows", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))]))
    return run


def _document_windows(lengths: list[int], bits: np.ndarray):
    """Each document's word count and the windows around its fingerprint hits."""
    def hits(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        at, values = fingerprints(hashes, length)
        place = (values % np.uint64(FILTER_BITS)).astype(np.int64)
        at = at[(bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
        if not len(at):
            return at, at
        starts = np.unique(at[:, None] - np.arange(length - gram_length(length) + 1))
        starts = starts[(starts >= 0) & (starts <= len(hashes) - length)]
        return starts, run_hashes(hashes, length)[starts].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, found = [], [], []
            for text in batch["text"]:
                text = text.as_py()
                hashes = word_hashes(words(text))
                counts.append(len(hashes))
                keys.append(xxh3_64_intdigest(text or b"") >> 1)
                found.append([{"start": s, "length": n, "window": w} for n in lengths
                              for s, w in zip(*map(np.ndarray.tolist, hits(hashes, n)), strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("window", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array(found, kind)],
                ["doc_id", "text_key", "n_words", "found"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) inside passages of ``benchmark`` (item_id, text).

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter item. Returns a row per document: doc_id, n_words, n_hit (words
    inside any passage), item_ids (the items found, as sorted strings) and
    text_key (a hash of the text). A null text has no words; an item without
    words is never found; an item without an id goes by the empty string.
    Rows that share a doc_id are judged each by its own text. An empty
    benchmark finds nothing.
    """
    items = staged(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                                    F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_benchmark_windows(window),
                               "item_id string, length int, windows array<long>, marks array<long>"), "benchmark-windows")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    marks = items.select(F.explode("marks").alias("mark"))
    filled = (marks.groupBy(F.expr("mark div 8").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, cast(mark % 8 AS int))")).alias("bits"))
              .toArrow())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()

    kind = docs.schema["doc_id"].dataType.simpleString()
    read = staged(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _document_windows(lengths, bits),
        f"doc_id {kind}, text_key long, n_words long, found array<struct<start:int,length:int,window:long>>"), "document-windows")
    passages = items.select("item_id", "length", F.explode("windows").alias("window"))
    hits = (read.select("doc_id", "text_key", F.inline("found")).join(passages, ["window", "length"])
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_id").alias("item_ids")))
    inside = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), F.size(inside).cast("long").alias("n_hit"),
                       F.array_sort("item_ids").alias("item_ids"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return read.join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), "text_key")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark table found in each document."""
    found = contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
