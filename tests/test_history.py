"""Histories and the revenue ledger against the states that they stand for."""

import pytest
from pyspark.sql import functions as F

from ebbflow import run
from ebbflow.operators.admission import live_rows
from ebbflow.plans.history import revenue_change_ledger, valid_at, validity
from ebbflow.sources.logs import CUSTOMER, LINEITEM, LOG_NAMES, NATION, ORDERS, SPECS, read_logs

from . import brute


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _cuts(logs):
    """Positions in the middle of all logs and inside the history of the most changed customer."""
    seqs = sorted(r.seq for name in LOG_NAMES for r in logs[name].select("seq").collect())
    most = logs[CUSTOMER.name].groupBy("c_custkey").agg(F.sort_array(F.collect_set("seq")).alias("all"), F.count_distinct("seq").alias("n"))
    return [seqs[0] - 1, seqs[len(seqs) // 3], most.orderBy(F.desc("n"), "c_custkey").first()["all"][1], seqs[-1]]


def test_history_equals_plain_loop(spark, folder):
    want = []
    for name, rows in brute.load(folder).items():
        key = brute.LOGS[name][0]
        accepted, versions = brute.decisions(name, rows)[0] if key else {}, {}
        for r in brute.distinct(rows)[0] if key else []:
            if accepted[r["seq"]] and r["op"] == "+":
                versions.setdefault(r[key], []).append([r["seq"], None])
            elif accepted[r["seq"]]:
                versions[r[key]][-1][1] = r["seq"]
        want += [(name, k, i, *span) for k, spans in versions.items() for i, span in enumerate(spans, 1)]
    got = run.change_history_job(spark, folder)
    assert sorted(tuple(r)[:4] for r in got.collect()) == sorted(w[:4] for w in want)
    assert {tuple(r) for r in got.collect()} == set(want)


@pytest.mark.parametrize("chunk", [None, 40])
def test_valid_rows_are_the_live_rows(spark, data_root, chunk):
    logs = read_logs(spark, f"{data_root}/sf0.001")
    for spec in (CUSTOMER, NATION, ORDERS, LINEITEM):
        log = logs[spec.name]
        history = validity(log, spec, rows_per_chunk=chunk and max(chunk, log.count() // 4)).persist()
        for cut in _cuts(logs)[1:]:
            live = live_rows(log, spec, cut)
            if spec.keyed:
                assert _rows(valid_at(history, cut).select("valid_from", *spec.column_names)) == _rows(live)
            else:
                copies = valid_at(history, cut).groupBy(*spec.column_names).count()
                assert _rows(copies) == _rows(live)


def test_ledger_adds_up_to_the_view(spark, folder):
    logs = read_logs(spark, folder)
    ledger = revenue_change_ledger(logs).persist()
    assert ledger.count() == ledger.select("seq", "n_name").distinct().count() > 0
    for cut in _cuts(logs):
        sums = ledger.where(F.col("seq") <= cut).groupBy("n_name").agg(
            F.round(F.sum("revenue_change"), 2).cast("decimal(38,2)"), F.sum("records_change").alias("n")).where("n > 0")
        assert _rows(sums) == _rows(run.revenue_view_as_of(spark, folder, cut).fillna(0, ["revenue"]))
    ops = {(name, r.seq): r.op for name in SPECS for r in logs[name].select("seq", "op").collect()}
    assert all(ops[r.table_name, r.seq] == r.op for r in ledger.collect())
