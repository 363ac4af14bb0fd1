"""The corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "item_id string, text string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    good = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(60)) for _ in range(12)]
    passage = " ".join(f"b{k}" for k in range(12))
    shared = "This line stands in many documents."
    return {
        1: good[0], 2: good[1] + "\n" + shared, 3: good[2] + "\n" + shared.upper(),
        4: good[3], 5: good[3].replace(good[3].split()[30], "other"),  # near copies
        6: f"{good[4]} {passage} {good[5]}",  # holds a benchmark passage
        7: None, 8: "", 9: "too short", 10: "again and " * 100, 11: good[6], 12: good[7],
    }, passage, shared


def test_stages_keep_clean_documents(spark, texts, scratch):
    by_id, passage, shared = texts
    rows = [(i, t, "en", "host" if i % 2 else None, len(t or "")) for i, t in by_id.items()]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", passage), (None, None)], BENCHMARK).write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 1, 2, 3, 4, 5, 6, 11, 12]] * 2 + [[1, 1, 2, 3, 4, 6, 11, 12], [1, 1, 2, 3, 4, 11, 12]]
    kept = {r.doc_id: r for r in docs.collect()}
    assert shared in kept[2].text and "LINE" not in kept[3].text and kept[3].n_chars == len(kept[3].text)
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()) == left[-1]


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], BENCHMARK).write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
