"""Cut long strings that an earlier document already holds, byte by byte.

Every string of the given length has one anchor, a short run of bytes chosen by
the string's content alone, so equal strings have equal anchors. Anchors that
several documents share are found first. Only the text around these is then
brought together and compared, string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.hashing import mixed
from ebbflow.llm.staging import documents, staged

LENGTH, GRAM = 50, 16
#: Low bits of a rank hold the place; texts are shorter than 256 MiB.
PLACE = np.uint64((1 << 28) - 1)
#: Parts per shuffle partition, so that a part fits in a task's memory.
PARTS = 4


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one number."""
    pairs = (data[:-1].astype(np.uint64) << np.uint64(8)) | data[1:]
    fours = (pairs[:-2] << np.uint64(16)) | pairs[2:]
    return (fours[:-4] << np.uint64(32)) | fours[4:]


def _grams(data: np.ndarray) -> np.ndarray:
    """A quick hash of the 16 bytes from each place on, good enough to choose anchors."""
    eights = _eights(data)
    grams = eights[:-8] * np.uint64(0x9E3779B97F4A7C15)
    grams += eights[8:]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return grams


def _strings(data: np.ndarray) -> np.ndarray:
    """A strong hash of the 50 bytes from each place on."""
    hashes = _eights(data)
    for step in (8, 16, LENGTH - 32):
        hashes = mixed(mixed(hashes[:-step]) + hashes[step:])
    return hashes


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's anchors: their hashes, and the first and last start of the strings each belongs to."""
    if len(text) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, none
    grams = _grams(np.frombuffer(text, np.uint8))
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return grams[owner[first]].view(np.int64), first, np.append(first[1:], len(owner)) - 1


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes.view(np.uint64) % np.uint64(parts)).astype(np.int32)


def _packed(part: np.ndarray, columns: dict[str, np.ndarray], texts: list[bytes] | None = None) -> pa.RecordBatch:
    """One row per part, with a list of each column's values, and its texts as one compressed string."""
    order = np.argsort(part, kind="stable")
    ids, first = np.unique(part[order], return_index=True)
    ends = np.append(first, len(order))
    rows = {"part": pa.array(ids, pa.int32())}
    for name, column in columns.items():
        rows[name] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(column[order]))
    if texts is not None:
        press, places = zstandard.ZstdCompressor(), order.tolist()
        rows["text"] = pa.array([press.compress(b"".join([texts[k] for k in places[a:b]])) for a, b in pairwise(ends.tolist())], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts made small before they are shuffled."""
    press = zstandard.ZstdCompressor()
    for batch in batches:
        texts = pa.array([press.compress(text) for text in batch["text"].to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["doc"], texts], ["doc_id", "doc", "text"])


def _list_anchors(parts: int):
    """Each anchor once a batch, under its smallest document, in the anchor's
    part. Anchors that documents of one batch share are known to be shared:
    they are listed for all of these, in further parts dealt by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(text)[0] for text in batch["text"].to_pylist()]
            if any(map(len, found)):
                doc, gram = np.repeat(batch["doc"].to_numpy(), [*map(len, found)]), np.concatenate(found)
                order = np.lexsort((doc, gram))
                doc, gram = doc[order], gram[order]
                leads = np.append(True, gram[1:] != gram[:-1])
                new = leads | np.append(True, doc[1:] != doc[:-1])
                doc, gram, leads = doc[new], gram[new], leads[new]
                known = ~leads | np.append(~leads[1:], False)
                part = np.concatenate([_part(gram[leads], parts), parts + doc[known] % parts]).astype(np.int32)
                yield _packed(part, {"doc": np.concatenate([doc[leads], doc[known]]), "gram": np.concatenate([gram[leads], gram[known]])})
    return run


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part together; parts arrive one after another."""
    held, of = [], None
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            part = row["part"][0].as_py()
            if held and part != of:
                yield pa.Table.from_batches(held)
                held = []
            held.append(row)
            of = part
    if held:
        yield pa.Table.from_batches(held)


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table[name].chunks])


def _shared(parts: int):
    """The anchors of a part that at least two documents have, a row for each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_part(batches):
            doc, gram = _flat(table, "doc"), _flat(table, "gram")
            if table["part"][0].as_py() < parts:
                order = np.argsort(gram)
                doc, gram = doc[order], gram[order]
                first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
                several = np.repeat(np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first), np.diff(first, append=len(gram)))
                doc, gram = doc[several], gram[several]
            yield pa.RecordBatch.from_pydict({"of_doc": doc, "gram": gram})
    return run


def _contexts(parts: int):
    """The text around each shared anchor: all strings that the anchor belongs
    to. Where a smaller document of the batch has the same text there, the
    place is settled; it goes without text to a further part dealt by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for batch in batches:
            ids, packed, shared = batch["doc"].to_pylist(), batch["text"].to_pylist(), batch["grams"]
            part, docs, starts, ends, texts, holder = [], [], [], [], [], {}
            for row in np.argsort(ids, kind="stable").tolist():
                doc, text = ids[row], expand.decompress(packed[row])
                gram, first, last = anchors(text)
                hits = np.flatnonzero(np.isin(gram, shared[row].values.to_numpy()))
                begins, stops = first[hits].tolist(), (last[hits] + LENGTH).tolist()
                around = [text[a:b] for a, b in zip(begins, stops, strict=True)]
                settled = np.array([holder.setdefault(piece, doc) < doc for piece in around], bool)
                part.append(np.where(settled, parts + doc % parts, _part(gram[hits], parts)))
                docs.append(np.full(len(hits), doc))
                starts += begins
                ends += stops
                texts += [b"" if done else piece for piece, done in zip(around, settled.tolist(), strict=True)]
            if texts:
                yield _packed(np.concatenate(part), {"doc": np.concatenate(docs), "start": np.array(starts), "end": np.array(ends)}, texts)
    return run


def _later_runs(doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (doc, start, end) of strings in ``texts`` that a smaller doc also holds."""
    lengths = np.array([*map(len, texts)])
    counts = lengths - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = _strings(np.frombuffer(b"".join(texts), np.uint8))[np.repeat(np.cumsum(lengths) - lengths, counts) + within]
    doc, at = np.repeat(doc, counts), np.repeat(start, counts) + within
    order = np.argsort(strings)
    strings, holders = strings[order], doc[order]
    first = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
    smallest = np.repeat(np.minimum.reduceat(holders, first), np.diff(first, append=len(order)))
    later = order[holders > smallest]
    later = later[np.lexsort((at[later], doc[later]))]
    doc, at = doc[later], at[later]
    begins = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1))[:len(at)])
    return doc[begins], at[begins], at[np.append(begins[1:], len(at))[:len(begins)] - 1] + LENGTH


def _repeated(parts: int):
    """Runs of text whose 50-byte strings a smaller doc also holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor()
        for table in _by_part(batches):
            doc, start, end = _flat(table, "doc"), _flat(table, "start"), _flat(table, "end")
            if table["part"][0].as_py() < parts:
                joined = b"".join([expand.decompress(text) for text in table["text"].to_pylist()])
                edges = np.append(0, np.cumsum(end - start)).tolist()
                order = np.argsort(doc, kind="stable")
                doc, start, end = doc[order], start[order], end[order]
                texts = [joined[edges[k]:edges[k + 1]] for k in order.tolist()]
                # Equal surroundings need no comparison: the smallest document keeps them, the others lose them whole.
                holder = {}
                settled = np.array([holder.setdefault(text, d) < d for text, d in zip(texts, doc.tolist(), strict=True)])
                left = np.flatnonzero(~settled)
                runs = _later_runs(doc[left], start[left], [texts[k] for k in left.tolist()])
                doc, start, end = (np.concatenate([whole[settled], some]) for whole, some in zip((doc, start, end), runs, strict=True))
            yield pa.RecordBatch.from_pydict({"of_doc": doc, "start": start, "end": end})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for packed, starts, ends in zip(batch["text"].to_pylist(), batch["starts"], batch["ends"], strict=True):
            text = expand.decompress(packed)
            edges = np.zeros(len(text) + 1, np.int64)
            if starts.is_valid:
                np.add.at(edges, starts.values.to_numpy(), 1)
                np.subtract.at(edges, ends.values.to_numpy(), 1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from ``docs`` (integer doc_id, text) each byte inside a 50-byte
    string that also starts in a document with a smaller doc_id.

    Strings are judged on the texts as given. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the
    remaining bytes, which need not be whole characters). A null text is
    empty. Rows that share a doc_id are one document to others, and should
    have equal texts; a null doc_id is the smallest.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = tasks * PARTS
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    docs = docs.select("doc_id", doc.alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(tasks, F.expr(f"part % {tasks}")).sortWithinPartitions("part")
    listed = docs.select("doc", "text").mapInArrow(_list_anchors(parts), "part int, doc array<long>, gram array<long>")
    shared = staged(grouped(listed).mapInArrow(_shared(parts), "of_doc long, gram long")
                    .groupBy("of_doc").agg(F.collect_list("gram").alias("grams")), "shared-anchors")
    small = docs.mapInArrow(_compressed, docs.schema)
    around = (small.join(shared, F.col("doc") == F.col("of_doc")).select("doc", "text", "grams")
              .mapInArrow(_contexts(parts), "part int, doc array<long>, start array<long>, end array<long>, text binary"))
    spans = staged(grouped(around).mapInArrow(_repeated(parts), "of_doc long, start long, end long")
                   .groupBy("of_doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeated-spans")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (small.join(spans, F.col("doc") == F.col("of_doc"), "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def cut_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What long repeats take from every document."""
    return without_repeats(documents(spark, data_dir)).drop("kept")
