"""Group documents whose sets of word shingles are almost the same.

Each set is sketched by rounds of hashed bin placement: in a round every
shingle falls into one bin with a value, a bin keeps its smallest, and later
rounds only fill bins that are still empty, so every coordinate fills and the
share of equal coordinates concentrates around the similarity. Bands of
coordinates then propose pairs, and whole sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ebbflow.llm.components import components
from ebbflow.llm.hashing import mixed, run_hashes, word_hashes
from ebbflow.llm.staging import documents, staged

EMPTY = np.uint64(2**64 - 1)
#: A pair at a similarity of 0.85 shares no band with a probability of about 1e-9, at 0.8 of 3e-6.
BANDS, ROWS = 42, 6
#: Coordinates, one byte each, of the sketches that are compared within groups.
FINE = 1024
#: About as many members of a group, and shingles of these, make up each half of a pair of blocks that one call compares.
BLOCK, BLOCK_SHINGLES = 2048, 4 << 20


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words; of a
    shorter text, one hash of all its words; of no words, none."""
    found = (text or b"").lower().split()
    if 0 < len(found) < words:
        return np.array([xxh3_64_intdigest(b" ".join(found), seed=words)], np.uint64)
    return np.unique(run_hashes(word_hashes(found), words))


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """The smallest placed value of each bin. Round r < bins drops each item
    into a hashed bin; round bins + i puts all items into bin i."""
    kept = np.full(bins, EMPTY)
    rounds = 0
    while len(items) and rounds < 2 * bins and (kept == EMPTY).any():
        # Rounds at a time; a later round's values are larger, so extra ones change nothing.
        block = np.arange(rounds, min(2 * bins, rounds + 1 + 4 * bins // len(items)), dtype=np.uint64)[:, None]
        draws = mixed(items + mixed(block + np.uint64(1)))
        at = np.where(block < bins, ((draws >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32), block - np.uint64(bins))
        values = (block << np.uint64(32)) | (draws & np.uint64(0xFFFFFFFF))
        np.minimum.at(kept, at.ravel().astype(np.int64), values.ravel())
        rounds += len(block)
    return kept


def bands(coordinates: np.ndarray, number: int) -> np.ndarray:
    """One hash for each of ``number`` equal bands of a sketch."""
    table = coordinates.reshape(number, -1)
    hashes = np.arange(number, dtype=np.uint64)
    for column in table.T:
        hashes = mixed(hashes) + column
    return mixed(hashes).view(np.int64)


def _sketched(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, lists = [], [], []
            for text in batch["text"]:
                items = shingles(text.as_py(), words)
                sizes.append(len(items))
                keys.append(xxh3_128_digest(items.tobytes()))
                lists.append(bands(sketch(items, BANDS * ROWS), BANDS) if len(items) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            flat = np.concatenate(lists) if lists else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _confirmed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            similar = []
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
                if a != last:
                    last, known = a, shingles(text_a.as_py(), words)
                other = shingles(text_b.as_py(), words)
                both = len(np.intersect1d(known, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(known) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(similar, pa.bool_()))
    return run


def _compared(words: int):
    """What members of a group are compared by: a fine sketch, then the whole set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words) for text in batch["text"]]
            briefs = [sketch(items, FINE).astype(np.uint8).tobytes() for items in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(briefs, pa.binary()), pa.array([items.view(np.int64) for items in sets], pa.list_(pa.int64()))],
                ["node", "brief", "items"])
    return run


def _joining(percent: int):
    """Links between the components of a group, as few as join what belongs
    together. Sketches that agree as often as those of similar sets do, less
    five standard deviations, propose a pair; the whole sets confirm it."""
    share = percent / 100

    def agree(briefs: np.ndarray, one: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
        enough = size * share - 5 * (size * share * (1 - share)) ** 0.5
        return rows[(briefs[rows, :size] == one[:size]).sum(axis=1) >= enough]

    def run(rows):
        rows = rows.sort_by([("part", "ascending"), ("node", "ascending")]).combine_chunks()
        briefs = np.frombuffer(b"".join(rows["brief"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        part, node, size = (rows[c].to_numpy() for c in ("part", "node", "n_shingles"))
        component = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        lists = rows["items"].combine_chunks()
        items, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *size])
        halves = part[0] != part[-1]
        found = []
        for i in range(np.searchsorted(part, part[0], "right")):
            first = np.searchsorted(part, part[i], "right") if halves else i + 1
            fits = first + np.flatnonzero((component[first:] != component[i])
                                          & (100 * np.minimum(size[first:], size[i]) >= percent * np.maximum(size[first:], size[i])))
            own = items[ends[i]:ends[i + 1]]
            for j in agree(briefs, briefs[i], agree(briefs, briefs[i], fits, FINE // 4), FINE):
                if component[i] != component[j]:
                    both = len(np.intersect1d(own, items[ends[j]:ends[j + 1]], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both):
                        component[component == component[j]] = component[i]
                        found.append(sorted((node[i], node[j])))
        ends = np.array(found, node.dtype).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return run


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    of_b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    of_a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    both = pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "text_a", "text_b")
    return staged(both.mapInArrow(_confirmed(words, percent), pairs.select("a", "b").schema), "near-links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of ``percent`` or more similarity.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and kept (doc_id = component_id). Words are split at ASCII white
    space with A-Z lowered. A null text or one without words links with
    nothing. Equal sets count as one node, so copies are never paired; rows
    that share a doc_id get a row each. Rows without a doc_id stand alone: a
    null component, kept.

    Within a band's group all members are compared with one of them, a hub;
    members that this joins need no comparison with each other. Where a group
    is still in parts, members are compared across the parts, in blocks, and
    only links that join two parts leave the task.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = staged(docs.mapInArrow(
        _sketched(words), f"doc_id {kind}, n_shingles long, set_key binary, bands array<long>"), "near-sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = staged(filled.groupBy("set_key").agg(F.min("doc_id").alias("node")), "near-classes")
    listed = (filled.join(classes, (filled["set_key"] == classes["set_key"]) & (filled["doc_id"] == classes["node"]), "left_semi")
              .select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("band")))
    shared = listed.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    members = staged(listed.join(shared.select("band", "hub"), "band"), "near-members")
    nodes = members.select(F.col("node").alias("doc_id")).distinct()
    texts = staged(docs.join(nodes, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-texts")

    sizes_fit = F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    of_hub = members.where("node = hub").select("band", F.col("n_shingles").alias("size_a"))
    by_hub = (members.where("node <> hub").withColumnRenamed("n_shingles", "size_b").join(of_hub, "band")
              .where(sizes_fit).select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    links = _confirm(by_hub, texts, words, percent)
    label = components(links)

    sides = members.join(label, "node", "left").select("band", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    apart = (sides.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.count("*").alias("n"), F.sum("n_shingles").alias("held"))
             .where("low < high AND n > 2")
             .select("band", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("held") / BLOCK_SHINGLES)).cast("int").alias("parts")))
    compared = texts.select("doc_id", "text").mapInArrow(_compared(words), f"node {kind}, brief binary, items array<long>")
    blocks = (sides.join(apart, "band").withColumn("part", F.expr("cast(pmod(xxhash64(node), parts) AS int)"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).join(compared, "node")
              .groupBy("band", F.least("part", "other"), F.greatest("part", "other")))
    label = components(links.union(blocks.applyInArrow(_joining(percent), by_hub.schema)))

    grouped = classes.join(label, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return (sketches.join(grouped, "set_key", "left")
            .withColumn("component_id", F.coalesce(F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")), "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of three words."""
    return near_duplicates(documents(spark, data_dir), words=3, percent=85)
