"""A Merkle manifest of a dataset: one digest for the whole, and for each row
the proof that ties it to that digest.

Rows are the leaves of one tree per group; the groups' roots are the leaves of
a last tree. Up to ``WIDTH`` consecutive nodes hash to their parent. Proofs
come from pointer jumping: every node starts with a pointer to its parent and
the digests beside it on the way, and joining the pointers with themselves
doubles the distance and appends the digests until all reach the root. Leaves
under one parent share the rest of the way, so they are unpacked last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.llm.staging import staged

WIDTH = 16


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and the value; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the place of each row in the given order, from 0 without gaps.

    The rows are sorted by ranges into stored files; a row's place is that in
    its file plus the rows of the files before it.
    """
    rows = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order), "in-order")
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return rows.join(files, "_file").withColumn("at", F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def _parents(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """The parents of a level's nodes (tree, size, at, node, digest) with their
    ``children`` in order. The only node of a tree stands for itself."""
    children = F.array_sort(F.collect_list(F.struct("at", "node", "digest", *carried)))
    runs = nodes.groupBy("tree", "size", F.floor(F.col("at") / WIDTH).alias("at")).agg(children.alias("children"))
    only = F.when(F.col("size") == 1, F.col("children")[0])
    return runs.select(
        "tree", F.ceil(F.col("size") / WIDTH).alias("size"), "at", (F.col("size") == 1).alias("alone"), "children",
        F.coalesce(only["node"], F.concat_ws("/", "tree", F.lit(level), "at")).alias("node"),
        F.coalesce(only["digest"], F.sha2(F.array_join("children.digest", ""), 256)).alias("digest"))


def _beside(i: Column) -> Column:
    """The digests before and after child ``i``, each joined to one text."""
    digests = F.col("children.digest")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"),
                    F.array_join(F.slice(digests, i + 2, F.lit(WIDTH)), "").alias("right"))


def _grown(nodes: DataFrame, level: int) -> tuple[DataFrame, DataFrame, int]:
    """Build trees from stored ``nodes`` up: the last node of each, a pointer
    (node, up, path) from every node below to its parent, and the levels added."""
    tops, first = nodes.where("size = 1"), level
    pointers = nodes.sparkSession.createDataFrame([], "node string, up string, path array<struct<left:string,right:string>>")
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        runs = staged(_parents(nodes.where("size > 1"), level), "tree-level")
        steps = runs.select(F.posexplode("children").alias("i", "child"), "children", F.col("node").alias("up")).select(
            "child.node", "up", F.array(_beside(F.col("i"))).alias("path"))
        pointers = pointers.union(steps)
        nodes, level, size = runs.select(tops.columns), level + 1, -(-size // WIDTH)
        tops = tops.union(nodes.where("size = 1"))
    return tops, pointers, level - first


def proofs(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Tie each of ``leaves`` to the root of all.

    Adds subroot (the root of the row's group), root, and path: per level, from
    the leaf up, the digests to the ``left`` and ``right`` of the way. Leaves
    lie by ``order`` within their group, nulls first; ties go by ``digest``, so
    repeated rows are leaves of their own in a defined order. Null is a group
    like others. Groups are ordered as their UTF-8 bytes, null first. No leaves
    give no rows. Column names that the trees use are free to ``leaves``.
    """
    names = leaves.columns
    packed = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                           F.struct(*names).alias("row"))
    placed = in_order(packed, "group", "order", "digest")
    groups = placed.groupBy(F.col("group").alias("_group")).agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", "size", (F.col("at") - F.col("tree")).alias("at"), F.concat_ws("/", "tree", F.lit(0), F.col("at") - F.col("tree")).alias("node"),
        "digest", "row")
    runs = staged(_parents(nodes, 1, "row"), "leaf-runs")
    tops, within, height = _grown(runs.select("tree", "size", "at", "node", "digest"), 2)

    tops = staged(tops, "group-roots")
    last = in_order(tops.select("tree", "node", "digest"), "tree")
    count = tops.count()
    upper = staged(last.select(F.lit("all").alias("tree"), F.lit(count).cast("long").alias("size"), "at", "node", "digest"), "root-leaves")
    root, above, more = _grown(upper, 1)
    here = F.array().cast("array<struct<left:string,right:string>>")
    ways, reach = staged(within.union(above), "pointers"), 1
    while reach < height + more:
        onward = ways.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("rest"))
        ways = staged(ways.join(onward, "up", "left").select(
            "node", F.coalesce("further", "up").alias("up"), F.concat("path", F.coalesce("rest", here)).alias("path")), "pointers")
        reach *= 2

    roots = tops.select("tree", F.col("digest").alias("subroot"))
    whole = root.first()
    tied = (runs.join(roots, "tree").join(ways.select("node", "path"), "node", "left")
            .select(F.posexplode("children").alias("i", "child"), "children", "alone", "subroot",
                    F.lit(whole and whole["digest"]).cast("string").alias("root"), F.coalesce("path", here).alias("path")))
    first = F.when(F.col("alone"), here).otherwise(F.array(_beside(F.col("i"))))
    return tied.select("child.row.*", "subroot", "root", F.concat(first, "path").alias("path"))


def folded(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf's ``digest`` leads to along its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]), 256))


def siblings_digest(path: str | Column = "path") -> Column:
    """One digest of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
