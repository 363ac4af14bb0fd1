"""Merkle proofs against a plain-Python build of the same trees."""

import hashlib
from itertools import groupby

import pytest

from ebbflow.llm.manifest import folded, proofs, row_digest, siblings_digest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def grown(nodes):
    """The root over (digest, leaves below) nodes; appends to each leaf what lies beside its way."""
    while len(nodes) > 1:
        level = []
        for k in range(0, len(nodes), 16):
            run = nodes[k:k + 16]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    leaf["beside"] += [d for j, (d, _) in enumerate(run) if j != i]
            level.append((digest(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = level
    return nodes[0]


def want(rows):
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def order(v):
        return (v is not None, str(v).encode() if isinstance(v, str) else v or 0)
    leaves = [{"id": i, "group": g, "leaf": digest(field(i), field(g), field(t)), "beside": []} for i, g, t in rows]
    leaves.sort(key=lambda x: (order(x["group"]), order(x["id"]), x["leaf"]))
    tops = []
    for _, same in groupby(leaves, key=lambda x: x["group"]):
        same = list(same)
        top = grown([(x["leaf"], [x]) for x in same])
        for x in same:
            x["subroot"] = top[0]
        tops.append(top)
    root = grown(tops)[0]
    return sorted((x["leaf"], x["subroot"], root, digest(*x["beside"])) for x in leaves)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [17, 1, 300, 16], [2] * 40 + [5000]])
def test_proofs_equal_plain_trees(spark, sizes):
    groups = [None, "", "Z", "a", "é", "一"] + [f"host{i}" for i in range(len(sizes))]
    rows = [(i * 7 % 9001, groups[g], "text é " * (i % 3)) for g, size in enumerate(sizes) for i in range(size)]
    rows += [rows[0], (None, groups[0], None)] if len(sizes) > 2 else []
    # "node" and "children" are names that the trees use themselves.
    docs = spark.createDataFrame([(*r, "n", 3) for r in rows], "doc_id long, source string, text string, node string, children int")
    leaves = docs.repartition(5).withColumn("leaf", row_digest("doc_id", "source", "text")).withColumn("other", row_digest("text"))
    tied = proofs(leaves, "source", "doc_id", "leaf")
    got = tied.select("leaf", "subroot", "root", siblings_digest(), folded("leaf").alias("folded"), folded("other").alias("wrong")).collect()
    assert sorted(tuple(r)[:4] for r in got) == want(rows)
    assert all(r.folded == r.root != r.wrong for r in got)


def test_no_leaves(spark):
    assert proofs(spark.createDataFrame([], "doc_id long, source string, leaf string"), "source", "doc_id", "leaf").count() == 0
