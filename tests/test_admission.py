"""Admission rules against a plain loop over every short change sequence."""

import itertools

import pytest
from pyspark.sql import functions as F

from ebbflow.operators.admission import admitted, live_rows
from ebbflow.sources.logs import CUSTOMER, LINEITEM


def loop_keyed(ops):
    """Reference: first insert wins, inserts and deletes alternate."""
    live, out = False, []
    for op in ops:
        ok = (op == "+" and not live) or (op == "-" and live)
        if ok:
            live = op == "+"
        out.append(ok)
    return out, live


def loop_bag(ops):
    """Reference: inserts always pass; a delete passes while a copy is live."""
    n, out = 0, []
    for op in ops:
        ok = op == "+" or (op == "-" and n > 0)
        if ok:
            n += 1 if op == "+" else -1
        out.append(ok)
    return out, n


SEQS = [s for k in range(1, 7) for s in itertools.product("+-", repeat=k)]


def _customer_rows(seqs):
    rows, expect, live = [], {}, {}
    pos = 0
    for key, ops in enumerate(seqs):
        flags, is_live = loop_keyed(ops)
        for i, (op, ok) in enumerate(zip(ops, flags)):
            pos += 1
            rows.append((pos, None, op, key, f"name{key}-{i}", None, key % 5, None, None, None, None))
            expect[pos] = ok
        live[key] = is_live
    return rows, expect, live


@pytest.mark.parametrize("rows_per_chunk", [None, 5])
def test_keyed_rule_matches_loop(spark, rows_per_chunk):
    rows, expect, live = _customer_rows(SEQS)
    # a replayed copy of some positions must not change anything
    rows += [r for r in rows if r[0] % 7 == 0]
    df = spark.createDataFrame(rows, CUSTOMER.schema())
    got = {r.seq: r.accepted for r in admitted(df, CUSTOMER, rows_per_chunk=rows_per_chunk).collect()}
    assert got == expect
    lv = live_rows(df, CUSTOMER, rows_per_chunk=rows_per_chunk).collect()
    assert {r.c_custkey for r in lv} == {k for k, v in live.items() if v}
    # the live row carries the values of the insert that made the key live
    for r in lv:
        ops = SEQS[r.c_custkey]
        last_ins = max(i for i, op in enumerate(ops) if op == "+" and loop_keyed(ops)[0][i])
        assert r.c_name == f"name{r.c_custkey}-{last_ins}"


@pytest.mark.parametrize("rows_per_chunk", [None, 4])
def test_bag_rule_matches_loop(spark, rows_per_chunk):
    rows, expect, live = [], {}, {}
    pos = 0
    for key, ops in enumerate(SEQS):
        flags, n = loop_bag(ops)
        for op, ok in zip(ops, flags):
            pos += 1
            # identical whole rows share every column; nulls count as equal
            rows.append((pos, None, op, key, None, 7, 1, None, None, None, None, "N", None,
                         None, None, None, None, None, None))
            expect[pos] = ok
        live[key] = n
    df = spark.createDataFrame(rows, LINEITEM.schema())
    got = {r.seq: r.accepted for r in admitted(df, LINEITEM, rows_per_chunk=rows_per_chunk).collect()}
    assert got == expect
    snap = {r.l_orderkey: r.copies for r in live_rows(df, LINEITEM, rows_per_chunk=rows_per_chunk).collect()}
    assert snap == {k: v for k, v in live.items() if v > 0}


def test_other_ops_are_ignored(spark):
    rows = [(1, None, "+", 1, "a", None, 1, None, None, None, None),
            (2, None, "*", 1, "b", None, 1, None, None, None, None),
            (3, None, "-", 1, "c", None, 1, None, None, None, None)]
    df = spark.createDataFrame(rows, CUSTOMER.schema())
    got = {r.seq: r.accepted for r in admitted(df, CUSTOMER).collect()}
    assert got == {1: True, 2: False, 3: True}
    assert live_rows(df, CUSTOMER).count() == 0


def test_chunked_scan_on_real_logs(spark, data_root):
    from ebbflow.sources.logs import SPECS, read_logs
    logs = read_logs(spark, f"{data_root}/sf0.001")
    for name, spec in SPECS.items():
        a = admitted(logs[name], spec).select("seq", "accepted")
        b = admitted(logs[name], spec, rows_per_chunk=11).select("seq", "accepted")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        la, lb = live_rows(logs[name], spec), live_rows(logs[name], spec, rows_per_chunk=11)
        assert la.exceptAll(lb).count() == 0 and lb.exceptAll(la).count() == 0, name
        assert la.count() > 0
