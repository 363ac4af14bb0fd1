"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from ebbflow.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def words():
    """Made-up words with chains of misspellings, each about ten times as rare as the last."""
    rng = random.Random(3)
    found = []
    for k in range(60):
        word = "".join(rng.choices("abé", k=rng.choice([7, 8, 9, 12])))
        n = 400
        while n:
            found += [word] * n
            i, n = rng.randrange(len(word)), n // rng.choice([9, 10, 11])
            word = word[:i] + rng.choice(["", "a", "ß" + word[i], "b"]) + word[i + 1:]
    return found + ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 30 + ["a" * 5000] * 2 + ["short"] * 5 + [None, ""]


def test_variants_equal_all_pairs(spark, words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    want = sorted((w, n, len(near[w]), form[w] or "", counts.get(form[w], 0), root(w)) for w, n in counts.items())
    assert any(form[form[w]] for w in counts if form[w])
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = spelling_variants(rows).collect()
    assert sorted((r.word, r.n, r.n_near, r.form or "", r.form_n or 0, r.root) for r in got) == want


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été, O'Neill ÀB_c日x"), (2, None), (3, "")], "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in letter_runs(docs).collect()] == [
        (1, w) for w in ("Été", "o", "neill", "Àb", "c", "x")]
    assert spelling_variants(letter_runs(docs).limit(0)).count() == 0
