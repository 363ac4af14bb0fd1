"""Corpus operators on small made-up texts, against plain-Python versions."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbflow.llm import chat, sequences
from ebbflow.llm.decontamination import contamination
from ebbflow.llm.lines import dropped_lines, without_lines
from ebbflow.llm.near_duplicates import near_duplicates
from ebbflow.llm.quality import judged
from ebbflow.llm.repeats import without_repeats
from ebbflow.llm.secrets import secrets
from ebbflow.llm.shards import write_shards

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, source string, band string, size int, component string"


def made_up_texts():
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdkmt" for b in "aeé" for c in ("n", "ra", "一", "st")]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = []
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 5, 60, 200]))
        texts.append("\n".join(" ".join(words[k:k + 12]) for k in range(0, len(words), 12)))
        if i % 3 == 0:
            texts.append(texts[-1].replace(words[0], "Other", 1))
        if i % 4 == 0:
            texts.append(texts[-1])
        if i % 5 == 0:
            texts.append(f"{words[0]} {passage}\n  {passage.upper()}  \n{words[-1]}")
    return texts + [None, "", " \n\t", "x" * 60_000, "word " * 9_000, passage]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last three columns bear names that the operators use themselves.
    return spark.createDataFrame([(i, t, f"host{i % 3}" if i % 7 else None, "b", 1, "c") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_every_row_once_in_gapless_slots(docs, no_docs, rows, scratch):
    shards = write_shards(docs, f"{scratch}/shards", shards=4, bucket_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text or "") for r in shards) == sorted((i, t or "") for i, t in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in shards)
    assert write_shards(no_docs, f"{scratch}/none").count() == 0


def near_copies(rows, words, percent):
    """What near_duplicates finds, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        found = (text or "").translate(LOWER).split()
        runs = [tuple(found[k:k + words]) for k in range(len(found) - words + 1)]
        sets[i] = set(runs or ([tuple(found)] if found else []))
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, rows, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words, percent).collect()}
    assert got == near_copies(rows, words, percent)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    """Made-up copies of one text, most of which are linked only through others."""
    monkeypatch.setattr("ebbflow.llm.near_duplicates.BLOCK", 16)
    rng = random.Random(8)
    text = [f"w{k}" for k in range(150)]
    rows = []
    for i in range(120):
        copy = list(text)
        for k in rng.sample(range(150), rng.choice([1, 2, 3, 3, 6])):
            copy[k] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    want = near_copies(rows, 3, 85)
    assert 1 < len({component for _, component, _ in want.values()}) < 60
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == want


def test_near_duplicates_of_nothing(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_contamination_equals_window_search(spark, docs, rows):
    items = [("b", rows[0][1]), ("a", rows[-1][1]), ("short", "Other"), (None, "ban dara"), ("none", None), ("twice", rows[-1][1])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        found = word.findall((text or "").translate(LOWER))
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[k:k + size]), set()).add(item or "")
    want = {}
    for i, text in rows:
        found, hit, ids = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if same := windows.get(tuple(found[k:k + size])):
                    hit.update(range(k, k + size))
                    ids |= same
        want[i] = (len(found), len(hit), sorted(ids))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, benchmark).collect()} == want
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_strings_equal_byte_search(docs, no_docs, rows):
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = True
        seen.update(own)
        want[i] = (int(gone.sum()), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in without_repeats(docs).collect()} == want
    assert without_repeats(no_docs).count() == 0


def test_repeated_lines_stay_in_their_first_document(docs, no_docs, rows):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in rows}
    left = without_lines(docs, dropped_lines(docs))
    assert left.columns == [*docs.columns, "lines_before", "lines_dropped"]
    assert {r.doc_id: r.text or "" for r in left.collect()} == want
    assert dropped_lines(no_docs).count() == 0


def test_secret_spans_and_owners(spark):
    # All credentials here are made up for the test.
    copied, own = "0123456789abcdef0123", "Zz9" * 10
    texts = [(i, f"é Token: '{copied}' AKIA{'Q' * 14}", f"o{i}") for i in range(3)]
    texts += [(3, f"id {own} password=short1 feed", "o1"), (4, None, None), (5, "", "o1")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, owner string").withColumn("hash", F.lit("x"))
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secrets(docs, "doc_id", "owner").collect()}
    assert found[0] == [("assign", 2, 30, False), ("hex", 10, 30, False), ("access", 32, 50, False)]
    assert found[3] == [("opaque", 3, 33, True)]
    assert found[4] == found[5] == []


def test_quality_measures_and_hosts(docs, no_docs, rows):
    judged_rows = {r.doc_id: r for r in judged(docs).collect()}
    for i, text in rows:
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        double = {r for r in runs if runs.count(r) > 1} if len(words) < 1000 else set(runs)
        covered = {k + j for k, run in enumerate(runs) if run in double for j in range(8)}
        got = judged_rows[i]
        assert (got.n_words, got.word_chars, got.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert got.n_repeat_words == (len(covered) if len(runs) > 1 else 0)
        assert not (got.kept and got.base_failed)
    assert judged(no_docs).count() == 0


def test_rules_are_enforced_on_hosts_that_fail_them(spark):
    """Made-up hosts: one is full of symbols, one of long words, others hold one such text each."""
    rng = random.Random(6)
    plain = [" ".join(f"word{rng.randrange(10**6)}" for _ in range(40)) for _ in range(420)]
    symbols, long_words = (lambda t: t.replace("word", "##$")), (lambda t: t.replace("word", "w" * 20))
    rows = []
    for i, text in enumerate(plain):
        host = ["spam", "codes", None, *"abcdefg"][i % 10]
        kind = {"spam": symbols, "codes": long_words}.get(host, symbols) if i % 4 or i < 10 else None
        bad = kind and (host in ("spam", "codes") or i < 10)
        rows.append((i, kind(text) if bad else text, host, bool(bad)))
    frame = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    got = {r.doc_id: (r.kept, r.enforced) for r in judged(frame).collect()}
    enforced = {"spam": ["symbols"], "codes": ["long_words"]}
    assert got == {i: (not (bad and host in enforced), enforced.get(host, [])) for i, _, host, bad in rows}
    assert {kept for kept, _ in got.values()} == {True, False}


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats, some of which say what a template would take for its marks.
    odd = r"a\\<|end|><s>\\[INST]"
    records = [f'{{"messages":[{{"role":"user","content":null}},{{"role":"assistant","content":"{odd}"}}]}}', '{"messages":[]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}', '{"prompt":"q","response":"a"}',
               '{"instruction":"q","input":"","output":"a"}', '{"other":1}', None]
    frame = spark.createDataFrame([*enumerate(records)], "conv_id long, json string").select("conv_id", F.parse_json("json").alias("record"))
    chats = chat.formatted_chats(frame).select("conv_id", chat.parsed_turns(F.col("formatted")).alias("turns"),
                                               chat.text_under(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    got = {r.conv_id: (r.turns and [tuple(t) for t in r.turns], r.loss) for r in chats.collect()}
    said = odd.replace("\\\\", "\\")
    plain = ([("user", "q"), ("assistant", "a")], "a")
    assert got == {0: ([("user", ""), ("assistant", said)], said), 1: ([], ""), 2: plain, 3: plain, 4: plain, 5: (None, None), 6: (None, None)}


def test_permutation_covers_every_slot():
    for size in (1, 2, 3, 100, 4097):
        assert sorted(sequences.permuted(np.arange(size), size, 3)) == list(range(size))


def test_sequences_hold_every_token_once(docs, no_docs, rows):
    import tiktoken
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shards = sequences.training_shards(docs, ranks, length=64, per_shard=50)
    read = sequences.sequences_from(shards, 0, length=64).collect()
    assert sorted(r.slot for r in read) == list(range(len(read)))
    assert sequences.sequences_from(shards, 70, length=64).count() == len(read) - 70
    import base64
    with open(ranks, "rb") as file:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("t", pat_str=sequences.PATTERN, mergeable_ranks=merges, special_tokens={})
    ids = np.concatenate([np.frombuffer(r.tokens, "<u2") for r in read])
    want = np.concatenate([coder.encode_ordinary(t) for _, t in rows if t]).astype(int)
    assert np.array_equal(np.sort(ids[ids < len(merges)]), np.sort(want))
    assert sequences.training_shards(no_docs, ranks).count() == 0


def test_digest_of_kept_lines_is_stable(docs):
    """Two runs over differently dealt rows agree."""
    def digest(frame):
        left = without_lines(frame, dropped_lines(frame)).orderBy("doc_id").collect()
        return hashlib.sha256("\0".join(r.text or "" for r in left).encode()).hexdigest()
    assert digest(docs) == digest(docs.repartition(3))
