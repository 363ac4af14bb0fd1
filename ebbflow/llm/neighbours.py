"""Approximate nearest neighbours by largest inner product.

Vectors are dealt over shards, and each shard holds a hierarchical navigable
small-world graph. Every layer is a prefix of the shard's nodes and keeps its
links in one flat array, so a shard is a single row of arrays. A search walks
down the layers of every shard, and the shards' results are merged.

Equal vectors are one node, however many rows hold them. An extra coordinate
gives all vectors of a shard the same length, so that the nearest by angle or
distance, which the graph needs, is the one with the largest inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.hashing import mixed
from ebbflow.llm.staging import staged

#: Links that a node chooses itself; as many may lead back from others.
LINKS = 16
#: Nodes among which these are chosen, and kept in mind while walking.
BEAM = 128
#: Rows compared at a time while a graph is built.
BLOCK = 512
#: The columns of a shard.
INDEX = {"size": pa.int32(), "shard": pa.int32(), "nodes": pa.list_(pa.int64()), "vectors": pa.list_(pa.float64()),
         "layers": pa.list_(pa.int32()), "links": pa.list_(pa.int32())}


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (vec_id, vector) that can be compared: neither null nor all
    zeros, and without null, infinite or undefined components."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))
    return vectors.where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))


def _chosen(points: np.ndarray) -> np.ndarray:
    """For each point up to LINKS others: near ones that lie in different
    directions first, then the nearest of the rest. -1 fills up."""
    n = len(points)
    links = np.full((n, LINKS), -1, np.int32)
    among = min(BEAM // 2, n - 1)
    for first in range(0, n if among else 0, BLOCK):
        own = np.arange(first, min(first + BLOCK, n))
        closeness = points[own] @ points.T
        closeness[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-closeness, among - 1, axis=1)[:, :among]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(closeness, near, 1), axis=1, kind="stable"), 1)
        closeness = np.take_along_axis(closeness, near, 1)
        between = points[near] @ points[near].transpose(0, 2, 1)
        spread = np.zeros(near.shape, bool)
        for c in range(among):
            spread[:, c] = ~(spread & (between[:, c] >= closeness[:, c, None])).any(axis=1)
        order = np.argsort(~spread, axis=1, kind="stable")[:, :LINKS]
        links[own, :order.shape[1]] = np.take_along_axis(near, order, 1)
    return links


def _both_ways(points: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Add to each node the nearest LINKS of those that link to it."""
    n = len(points)
    start, place = np.nonzero(links >= 0)
    end = links[start, place].astype(np.int64)
    new = ~np.isin(end * n + start, start * n + end)
    start, end = start[new], end[new]
    order = np.lexsort((start, -np.einsum("ij,ij->i", points[start], points[end]), end))
    start, end = start[order], end[order]
    rank = np.arange(len(end)) - np.searchsorted(end, end)
    back = np.full((n, LINKS), -1, np.int32)
    back[end[rank < LINKS], rank[rank < LINKS]] = start[rank < LINKS]
    return np.concatenate([links, back], axis=1)


def _levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate, which makes all equally long."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max(initial=1)
    return np.column_stack([vectors, np.sqrt(longest - squares)]).astype(np.float32)


def _graph(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("node")
    nodes = rows["node"].to_numpy()
    draws = mixed(mixed(nodes.astype(np.uint64) + np.uint64(7))) / 2.0**64
    level = np.floor(-np.log(np.maximum(draws, 2.0**-64)) / np.log(LINKS)).astype(int)
    order = np.argsort(-level, kind="stable")
    vectors = np.array(rows["vector"].to_pylist())[order]
    scale = np.abs(vectors).max()
    points = _levelled(vectors / scale)
    layers = [int((level >= k).sum()) for k in range(level.max() + 1)]
    links = np.concatenate([_both_ways(points[:m], _chosen(points[:m])).ravel() for m in layers])
    row = [key[0].as_py(), key[1].as_py(), nodes[order], vectors.ravel(), layers, links]
    return pa.table([pa.array([v], t) for v, t in zip(row, INDEX.values(), strict=True)], list(INDEX))


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, at: np.ndarray, beam: int) -> np.ndarray:
    """Per query the ``beam`` nearest nodes met from ``at`` on, nearest first;
    the number of nodes stands for none."""
    none, row = len(links), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), none + 1), bool)
    seen[:, none] = True
    seen[row, at] = True
    close = np.where(at < none, np.einsum("qkd,qd->qk", points[np.minimum(at, none - 1)], queries), -np.inf)
    fresh = at < none
    while fresh.any():
        # A few open nodes of each query at a time.
        step = np.argsort(np.where(fresh, -close, np.inf), axis=1, kind="stable")[:, :4]
        near = links[np.minimum(at[row, step], none - 1)]
        near = np.where((fresh[row, step])[:, :, None] & (near >= 0), near, none).reshape(len(queries), -1)
        fresh[row, step] = False
        near.sort(axis=1)
        new = ~seen[row, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[row, near] = True
        which, column = np.nonzero(new)
        score = np.full(near.shape, -np.inf, np.float32)
        score[which, column] = np.einsum("ij,ij->i", points[near[which, column]], queries[which])
        at, close = np.concatenate([at, np.where(new, near, none)], axis=1), np.concatenate([close, score], axis=1)
        fresh = np.concatenate([fresh, new], axis=1)
        best = np.argsort(-close, axis=1, kind="stable")[:, :beam]
        at, close, fresh = at[row, best], close[row, best], fresh[row, best]
    return at


def _found(k: int, beam: int):
    def run(key: tuple[pa.Scalar, ...], index: pa.Table, block: pa.Table) -> pa.Table:
        query_id, nodes, scores = [], [], []
        if index.num_rows and block.num_rows:
            size, layers = key[0].as_py(), index["layers"][0].as_py()
            ids = index["nodes"].combine_chunks().flatten().to_numpy()
            vectors = index["vectors"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            flat = index["links"].combine_chunks().flatten().to_numpy()
            points = _levelled(vectors / np.abs(vectors).max())
            asked = block["queries"].combine_chunks().flatten()
            wanted = asked.field("vector").flatten().to_numpy().reshape(-1, size)
            wants = np.column_stack([wanted / np.abs(wanted).max(axis=1, keepdims=True), np.zeros(len(wanted))]).astype(np.float32)
            offsets = np.cumsum([0, *layers]) * 2 * LINKS
            for part in range(0, len(wants), BLOCK):
                q = wants[part:part + BLOCK]
                at = np.zeros((len(q), 1), np.int64)
                for layer in reversed(range(len(layers))):
                    links = flat[offsets[layer]:offsets[layer + 1]].reshape(-1, 2 * LINKS)
                    at = _walk(points, links, q, at, beam if layer == 0 else 4)
                    at = np.where(at < len(links), at, layers[max(layer - 1, 0)])
                which, column = np.nonzero(at[:, :k] < len(ids))
                node = at[which, column]
                query_id.append(asked.field("vec_id").to_numpy()[part + which])
                nodes.append(ids[node])
                scores.append(np.einsum("ij,ij->i", vectors[node], wanted[part + which]))
        columns = [np.concatenate(c) if c else np.empty(0) for c in (query_id, nodes, scores)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "node", "score"])
    return run


def build_index(vectors: DataFrame, rows_per_shard: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Index the usable rows of ``vectors`` (vec_id, vector).

    Returns the shards (one row of arrays each) and the members of the nodes:
    node, vec_id. A node bears the smallest vec_id of its equal vectors. Rows
    that share a vec_id should not differ. Vectors of other lengths have shards
    of their own. No rows give no shards.
    """
    rows = usable(vectors)
    nodes = staged(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "vector-nodes")
    members = staged(rows.join(nodes, "vector").select("node", "vec_id").distinct(), "vector-members")
    shards = 1 + nodes.count() // rows_per_shard
    dealt = nodes.select("node", "vector", F.size("vector").alias("size"),
                         F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    return staged(dealt.groupBy("size", "shard").applyInArrow(
        _graph, "size int, shard int, nodes array<long>, vectors array<double>, layers array<int>, links array<int>"), "vector-shards"), members


def nearest(index: tuple[DataFrame, DataFrame], queries: DataFrame, k: int = 20, beam: int = BEAM,
            block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for each of ``queries``
    (vec_id, vector), not counting the query's own row.

    Returns query_id, rank (from 1), vec_id, score. Ties go to the smaller
    vec_id. Unusable queries give no rows. Queries meet the shards in blocks of
    about ``block_rows``; a larger ``beam`` finds more of the true neighbours.
    """
    shards, members = index
    asked = staged(usable(queries), "vector-queries")
    blocks = 1 + asked.count() // block_rows
    packed = (asked.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")))
    last = shards.agg(F.max("shard")).first()[0] or 0
    pairs = shards.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    parts = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"))
    keys = ["size", "shard", "block"]
    found = pairs.groupBy(*keys).cogroup(parts.groupBy(*keys)).applyInArrow(
        _found(k + 1, max(beam, k + 1)), "query_id long, node long, score double")

    def best(rows: DataFrame, key: str, *order, n: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return rows.withColumn("rank", place).where(F.col("rank") <= n)
    # Of equal vectors, only the smallest ids can be among the nearest.
    few = best(members, "node", "vec_id", n=k + 1).drop("rank")
    near = best(found, "query_id", F.desc("score"), "node", n=k + 1).drop("rank").join(few, "node").where("vec_id <> query_id")
    return best(near, "query_id", F.desc("score"), "vec_id", n=k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth row of the embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"))
