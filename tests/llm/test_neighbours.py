"""Nearest neighbours against a comparison with every row."""

import numpy as np
import pytest

from ebbflow.llm.neighbours import build_index, nearest


def recall(spark, rows, queries, k, **settings):
    """The share of true neighbours found; the rest of each answer is checked here."""
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, vector array<float>, node string, shard int")
    got = {}
    for r in nearest(build_index(table.repartition(4), **settings), table.where(table.vec_id.isin(queries)), k=k).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    sound = {i: np.array(v, np.float32).astype(float) for i, v in rows
             if v and None not in v and np.isfinite(v).all() and any(v)}
    assert set(got) <= set(queries) & set(sound)
    hits = total = 0
    for q in set(queries) & set(sound):
        scores = {i: v @ sound[q] for i, v in sound.items() if i != q and len(v) == len(sound[q])}
        want = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k]
        found = sorted(got.get(q, []))
        assert [rank for rank, _, _ in found] == list(range(1, len(want) + 1))
        assert [s for _, _, s in found] == pytest.approx([scores[i] for _, i, _ in found], abs=1e-9)
        assert found == sorted(found, key=lambda f: (-round(f[2], 9), f[1]))
        hits, total = hits + len({i for _, i, _ in found} & set(want)), total + len(want)
    return hits / max(total, 1)


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 48))
    vectors = centres[rng.integers(30, size=3000)] * rng.choice([0.3, 1.5], size=(3000, 1)) + rng.normal(size=(3000, 48))
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    assert recall(spark, rows, list(range(0, 3000, 20)), 20, rows_per_shard=1500) >= 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []),
            (8, [2.0, 0.0]), (9, [1.0, 0.0, 1.0]), (10, [1.0, 0.0, 2.0])] + [(i, [0.6, 0.8]) for i in range(20, 60)]
    assert recall(spark, rows, [1, 2, 3, 4, 6, 7, 8, 9, 20, 40], 5) == 1
    assert recall(spark, rows[1:4], [2, 3, 4], 5) == 0
    assert recall(spark, rows[:1], [1], 5) == 0
