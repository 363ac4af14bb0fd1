"""Exports of net changes, and revenue credited as first booked, against plain loops."""

from collections import Counter, defaultdict

import pytest

from ebbflow import run
from ebbflow.plans.exports import last_export
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, brute.load(folder)


def _live(name, rows, position):
    """Copies of each live row at a log position."""
    columns = brute.LOGS[name][1]
    live = brute.decisions(name, [r for r in rows if r["seq"] <= position])[1]
    return Counter({tuple(r[c] for c in columns): r.get("copies", 1) for r in live})


def _changes(logs, start, end):
    want = defaultdict(lambda: [0, 0])
    for name, rows in logs.items():
        before, after = _live(name, rows, start), _live(name, rows, end)
        for side, gone in enumerate((before - after, after - before)):
            for row, n in gone.items():
                want[name, row[0]][side] += n
    return {(*key, *counts) for key, counts in want.items()}


def test_exports_follow_each_other(spark, tables, scratch):
    folder, logs = tables
    seqs = [r["seq"] for rows in logs.values() for r in rows]
    middle, late = (min(seqs) + max(seqs)) // 2, min(seqs) + (max(seqs) - min(seqs)) * 4 // 5
    first = run.net_changes_job(spark, folder, end=late, start=middle, out_dir=scratch)
    assert {tuple(r) for r in first.collect()} == _changes(logs, middle, late)
    assert last_export(spark, scratch) == late
    second = run.net_changes_job(spark, folder, out_dir=scratch)
    assert {tuple(r) for r in second.collect()} == _changes(logs, late, max(seqs))
    assert run.net_changes_job(spark, folder, out_dir=scratch).count() == 0


def test_first_export_starts_in_the_middle(spark, tables):
    folder, logs = tables
    seqs = [r["seq"] for rows in logs.values() for r in rows]
    got = [tuple(r) for r in run.net_changes_job(spark, folder).collect()]
    assert set(got) == _changes(logs, (min(seqs) + max(seqs)) // 2, max(seqs)) and len(got) == len(set(got)) > 0


def _nation_at(name, rows, nation):
    """key -> its versions (valid_from, valid_to, nation) in order."""
    key, versions = brute.LOGS[name][0], defaultdict(list)
    accepted = brute.decisions(name, rows)[0]
    for r in brute.distinct(rows)[0]:
        if accepted[r["seq"]] and r["op"] == "+":
            versions[r[key]].append([r["seq"], None, r[nation]])
        elif accepted[r["seq"]]:
            versions[r[key]][-1][1] = r["seq"]

    def at(k, position):
        valid = [v for v in versions.get(k, []) if v[0] <= position and (v[1] is None or v[1] > position)]
        later = [v for v in versions.get(k, []) if v[0] > position]
        return (valid or later or [(None, None, None)])[0][2]
    return at


def test_revenue_as_booked(spark, tables):
    folder, logs = tables
    live = brute.live_tables(logs)
    booked = {}
    for r in logs["order_changes"]:
        if r["op"] == "+":
            booked.setdefault(r["o_orderkey"], r["seq"])
    customer = _nation_at("customer_changes", logs["customer_changes"], "c_nationkey")
    supplier = _nation_at("supplier_changes", logs["supplier_changes"], "s_nationkey")
    regions = {r["r_regionkey"] for r in live["region_changes"]}
    nations = {n["n_nationkey"]: n["n_name"] for n in live["nation_changes"] if n["n_regionkey"] in regions}
    orders = {o["o_orderkey"]: o for o in live["order_changes"] if o["o_orderdate"]}
    revenue, copies = defaultdict(list), Counter()
    for li in live["lineitem_changes"]:
        order = orders.get(li["l_orderkey"])
        if order:
            at = booked[li["l_orderkey"]]
            home = customer(order["o_custkey"], at)
            if home in nations and home == supplier(li["l_suppkey"], at):
                key = order["o_orderdate"].year, nations[home]
                copies[key] += li["copies"]
                if None not in (li["l_discount"], li["l_extendedprice"]):
                    revenue[key].append(li["l_extendedprice"] * (1 - li["l_discount"]) * li["copies"])
    want = {(*key, brute.money(sum(revenue[key])) if revenue[key] else None, n) for key, n in copies.items()}
    assert {tuple(r) for r in run.revenue_as_booked(spark, folder).collect()} == want and want
