"""Queries without reference SQL, checked against plain-Python versions."""

from collections import defaultdict
from decimal import Decimal

import pytest

from ebbflow import run
from ebbflow.sources.logs import read_logs
from tests import brute


@pytest.fixture(scope="module")
def small(data_root):
    d = f"{data_root}/sf0.001"
    return d, brute.load(d)


def test_q5_matches_plain_join(spark, small):
    d, logs = small
    rows = brute.joined(brute.live_tables(logs), 1994)
    exp = defaultdict(lambda: [Decimal(0), 0])
    for r in rows:
        if r["revenue"] is not None:
            exp[r["n_name"]][0] += r["revenue"] * r["copies"]
        exp[r["n_name"]][1] += r["copies"]
    got = {r.n_name: (r.revenue, r.total_records) for r in run.q5_standard(spark, d).collect()}
    assert got == {k: (brute.money(v[0]), v[1]) for k, v in exp.items()}
    assert got, "the 1994 result must not be empty"


def test_avg_ranking_and_reports(spark, small):
    d, logs = small
    rows = brute.joined(brute.live_tables(logs), 1994)
    s, n, nn = defaultdict(Decimal), defaultdict(int), defaultdict(int)
    for r in rows:
        n[r["n_name"]] += r["copies"]
        if r["revenue"] is not None:
            s[r["n_name"]] += r["revenue"] * r["copies"]
            nn[r["n_name"]] += r["copies"]
    got = {r.n_name: (r.avg_revenue, r.total_records) for r in run.avg_revenue_by_nation(spark, d).collect()}
    assert got == {k: (brute.money(s[k] / nn[k]) if nn[k] else None, n[k]) for k in n}
    ranking = sorted(run.nation_revenue_ranking(spark, d).collect(), key=lambda r: r.position)
    assert [r.position for r in ranking] == list(range(1, len(ranking) + 1))
    order = sorted(n, key=lambda k: (-brute.money(s[k]), k))
    assert [r.n_name for r in ranking] == order
    lines = {r.line for r in run.report_statistics(spark, d).collect()}
    assert f"nationName: {order[0]}, sumRevenue: {brute.money(s[order[0]])}, totalRecords: {n[order[0]]}" in lines
    rr = sorted(run.report_ranking(spark, d).collect(), key=lambda r: r.position)
    assert rr[0].line == f"{order[0]}, {brute.money(s[order[0]])}"


def test_top_suppliers(spark, small):
    d, logs = small
    rows = brute.joined(brute.live_tables(logs), 1994)
    per = defaultdict(Decimal)
    nat = {}
    for r in rows:
        if r["revenue"] is not None:
            per[r["s_suppkey"]] += r["revenue"] * r["copies"]
        nat[r["s_suppkey"]] = r["n_name"]
    exp = defaultdict(list)
    for k, v in sorted(per.items(), key=lambda kv: (-brute.money(kv[1]), kv[0])):
        if len(exp[nat[k]]) < 3:
            exp[nat[k]].append(k)
    got = defaultdict(list)
    for r in sorted(run.top_suppliers_per_nation(spark, d).collect(), key=lambda r: (r.n_name, r.rank)):
        got[r.n_name].append(r.s_suppkey)
    assert dict(got) == dict(exp)


def test_decisions_drop_report_and_stats(spark, small):
    d, logs = small
    drops = {(r.seq, r.reason): (r.table_name, r.op, r.rows) for r in run.guard_drop_report(spark, d).collect()}
    stats = {r.table_name: r for r in run.changelog_stats(spark, d).collect()}
    for name, rows in logs.items():
        acc, live = brute.decisions(name, rows)
        uniq, copies = brute.distinct(rows)
        for r in uniq:
            if copies[r["seq"]] > 1:
                assert drops[(r["seq"], "repeated_copy")] == (name, r["op"], copies[r["seq"]] - 1)
            if not acc[r["seq"]]:
                reason = "insert_of_live_key" if r["op"] == "+" else "delete_of_absent_row"
                assert drops[(r["seq"], reason)] == (name, r["op"], 1)
        st = stats[name]
        assert (st.rows, st.seqs, st.applied, st.ignored) == (len(rows), len(uniq), sum(acc.values()),
                                                             len(acc) - sum(acc.values()))
        assert st.live_rows == sum(r.get("copies", 1) for r in live)
    n_expected = sum(
        sum(1 for r in brute.distinct(rows)[0] if brute.distinct(rows)[1][r["seq"]] > 1)
        + sum(1 for v in brute.decisions(name, rows)[0].values() if not v)
        for name, rows in logs.items())
    assert len(drops) == n_expected


def test_late_changes(spark, small):
    d, logs = small
    exp = set()
    for name, rows in logs.items():
        uniq, _ = brute.distinct(rows)
        top = None
        for r in uniq:
            t = r["changed_at"]
            if t is None:
                continue
            if top is not None and (top - t).total_seconds() > 3600:
                exp.add((name, r["seq"], int((top - t).total_seconds() // 1)))
            top = t if top is None else max(top, t)
    got = {(r.table_name, r.seq, r.lateness_seconds) for r in run.late_change_report(spark, d).collect()}
    assert got == exp and exp


def test_children_before_parents_and_moves(spark, small):
    d, logs = small
    o_acc, _ = brute.decisions("order_changes", logs["order_changes"])
    l_acc, _ = brute.decisions("lineitem_changes", logs["lineitem_changes"])
    orders = [r for r in brute.distinct(logs["order_changes"])[0] if o_acc[r["seq"]]]
    lines = [r for r in brute.distinct(logs["lineitem_changes"])[0] if l_acc[r["seq"]] and r["op"] == "+"]
    exp = set()
    for li in lines:
        k, s = li["l_orderkey"], li["seq"]
        before = [o for o in orders if o["o_orderkey"] == k and o["seq"] < s]
        if not before or before[-1]["op"] == "-":
            after = [o["seq"] for o in orders if o["o_orderkey"] == k and o["seq"] > s and o["op"] == "+"]
            exp.add((s, k, after[0] if after else None))
    got = {(r.seq, r.l_orderkey, r.order_seq) for r in run.children_before_parents(spark, d).collect()}
    assert got == exp
    c_acc, _ = brute.decisions("customer_changes", logs["customer_changes"])
    prev, moves = {}, set()
    for r in brute.distinct(logs["customer_changes"])[0]:
        if c_acc[r["seq"]] and r["op"] == "+":
            k = r["c_custkey"]
            if k in prev and prev[k] != r["c_nationkey"]:
                moves.add((k, r["seq"], prev[k], r["c_nationkey"]))
            prev[k] = r["c_nationkey"]
    got = {(r.c_custkey, r.seq, r.from_nation, r.to_nation) for r in run.customer_nation_moves(spark, d).collect()}
    assert got == moves


def test_views_over_time(spark, small):
    d, logs = small
    from ebbflow.plans import views
    from ebbflow.sources.logs import read_logs
    sl = read_logs(spark, d)
    cuts = views.even_cuts(sl, 3)
    ep = {(r.epoch, r.n_name): (r.revenue, r.total_records) for r in run.revenue_view_epochs(spark, d, cuts).collect()}
    for i, cut in enumerate(cuts, start=1):
        cut_logs = {n: [r for r in rows if r["seq"] <= cut] for n, rows in logs.items()}
        rows = brute.joined(brute.live_tables(cut_logs), 1994)
        exp = defaultdict(lambda: [Decimal(0), 0])
        for r in rows:
            if r["revenue"] is not None:
                exp[r["n_name"]][0] += r["revenue"] * r["copies"]
            exp[r["n_name"]][1] += r["copies"]
        assert {k[1]: v for k, v in ep.items() if k[0] == i} == \
            {k: (brute.money(v[0]), v[1]) for k, v in exp.items()}
    feed = run.view_change_feed(spark, d, cuts).collect()
    for r in feed:
        old = ep.get((r.epoch - 1, r.n_name))
        new = ep.get((r.epoch, r.n_name))
        assert old != new
        assert (r.old_revenue, r.old_records) == (old or (None, None))
        assert (r.new_revenue, r.new_records) == (new or (None, None))
    changed = {(e, n) for (e, n) in set(ep) | {(e + 1, n) for (e, n) in ep if e < len(cuts)}
               if ep.get((e - 1, n)) != ep.get((e, n))}
    assert {(r.epoch, r.n_name) for r in feed} == changed


def test_current_table_merge_replay(spark, small, scratch):
    d, logs = small
    from pyspark.sql import functions as F
    from ebbflow.plans.views import CurrentTable
    from ebbflow.sources.logs import CUSTOMER, read_log
    log = read_log(spark, d, CUSTOMER.name)
    mid = sorted(r["seq"] for r in logs["customer_changes"])[len(logs["customer_changes"]) // 2]
    first, second = log.where(F.col("seq") <= mid), log.where(F.col("seq") > mid)
    table = CurrentTable(spark, scratch, CUSTOMER)
    table.merge(first)
    table.merge(second)
    after = {tuple(r) for r in table.read()[0].collect()}
    table.merge(first)  # a replayed batch changes nothing
    assert {tuple(r) for r in table.read()[0].collect()} == after
    _, live = brute.decisions("customer_changes", logs["customer_changes"])
    assert {r[1] for r in after} == {r["c_custkey"] for r in live}
    assert {(r[0], r[1]) for r in after} == {(r["seq"], r["c_custkey"]) for r in live}
    one = log.where(F.col("c_custkey") == after.copy().pop()[1])
    assert len(table.merge(one)) == 1  # a small batch writes few buckets
    assert {tuple(r) for r in table.read()[0].collect()} == after
    reverse = CurrentTable(spark, f"{scratch}/reverse", CUSTOMER)
    for part in (second, first, second):  # later half first, then a replay
        reverse.merge(part)
    assert {tuple(r) for r in reverse.read()[0].collect()} == after


def test_joins_read_only_their_own_logs(spark, small, scratch):
    d, _ = small
    for name in ("region_changes", "nation_changes"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert run.join_region_nation(spark, scratch).count() == run.join_region_nation(spark, d).count() > 0


def test_compaction_then_changes_equals_full_log(spark, small, scratch):
    d, logs = small
    from ebbflow.plans import views
    from ebbflow.plans.q5 import q5_standard
    from ebbflow.sources.logs import read_logs
    sl = read_logs(spark, d)
    cut = views.even_cuts(sl, 2)[0]
    report = views.snapshot_compaction(spark, sl, scratch, cut).collect()
    assert {r.table_name for r in report} == set(logs)
    base = views.LiveTables(**{s: spark.read.parquet(f"{scratch}/{n}") for n, s in
                               [("region_changes", "region"), ("nation_changes", "nation"),
                                ("supplier_changes", "supplier"), ("customer_changes", "customer"),
                                ("order_changes", "orders"), ("lineitem_changes", "lineitem")]})
    top = views.last_position(sl)
    resumed = q5_standard(views.advance(sl, base, cut, top), 1994).collect()
    full = run.q5_standard(spark, d).collect()
    assert {tuple(r) for r in resumed} == {tuple(r) for r in full}


def test_statistics_of_empty_logs_are_zero(spark, data_root):
    from ebbflow.plans.changes import changelog_stats
    logs = {name: log.limit(0) for name, log in read_logs(spark, f"{data_root}/sf0.001").items()}
    assert sorted(tuple(r) for r in changelog_stats(logs).collect()) == [(name, *[0] * 7) for name in sorted(logs)]


def test_only_known_tags_are_routed(spark, data_root, scratch):
    rows = run.changelog_route(spark, f"{data_root}/odd", scratch).collect()
    feed = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet").collect()
    tags = {"region", "nation", "supplier", "customer", "orders", "lineitem"}
    fields = {r.line_id: r.line.removesuffix("|").split("|") for r in feed}
    assert {(r.line_id, r.tag) for r in rows} == {(i, f[1]) for i, f in fields.items() if len(f) > 1 and f[1] in tags}
    assert spark.read.parquet(f"{scratch}/routed").count() == len(rows)
    assert spark.read.parquet(f"{scratch}/rejects").count() == sum(len(f) < 2 for f in fields.values())
