"""Reports that split or explain Q5 revenue, and deletes under two identities, against plain loops."""

from collections import defaultdict
from decimal import Decimal

import pytest

from ebbflow import run
from ebbflow.plans.changes import delete_identity_report
from ebbflow.sources.logs import read_logs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    logs = brute.load(folder)
    return folder, logs, brute.live_tables(logs)


def _keyed(rows, key):
    return {r[key]: r for r in rows}


def _linked(live):
    """Each live line with its order, customer, supplier, and their nations where live in a live region."""
    regions = _keyed(live["region_changes"], "r_regionkey")
    nations = _keyed(live["nation_changes"], "n_nationkey")
    orders, customers = _keyed(live["order_changes"], "o_orderkey"), _keyed(live["customer_changes"], "c_custkey")
    suppliers = _keyed(live["supplier_changes"], "s_suppkey")
    for li in live["lineitem_changes"]:
        o = orders.get(li["l_orderkey"])
        revenue = None if None in (li["l_discount"], li["l_extendedprice"]) else li["l_extendedprice"] * (1 - li["l_discount"])
        yield li["copies"], revenue, o, o and customers.get(o["o_custkey"]), suppliers.get(li["l_suppkey"]), nations, regions


def _totals(rows):
    """key -> (revenue or None, copies) of (key, revenue, copies) rows."""
    out = defaultdict(lambda: [None, 0])
    for key, revenue, copies in rows:
        if revenue is not None:
            out[key][0] = (out[key][0] or Decimal(0)) + revenue * copies
        out[key][1] += copies
    return {key: (brute.money(revenue), copies) for key, (revenue, copies) in out.items()}


def test_trade_and_priorities(spark, tables):
    folder, _, live = tables
    trade, priority = [], []
    for copies, revenue, o, c, s, nations, regions in _linked(live):
        if o and c and s and o["o_orderdate"] and o["o_orderdate"].year == 1994:
            pair = [nations.get(k) for k in (s["s_nationkey"], c["c_nationkey"])]
            if all(n and n["n_regionkey"] in regions for n in pair):
                trade.append(((pair[0]["n_nationkey"], pair[1]["n_nationkey"], pair[0]["n_name"], pair[1]["n_name"]), revenue, copies))
                if pair[0] is pair[1]:
                    priority.append(((pair[0]["n_name"], o["o_orderpriority"]), revenue, copies))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in run.nation_trade_matrix(spark, folder).collect()}
    assert got == _totals(trade) and got
    got = {tuple(r)[:2]: tuple(r)[2:] for r in run.revenue_by_order_priority(spark, folder).collect()}
    assert got == _totals(priority) and got


def test_every_line_is_accounted_for(spark, tables):
    folder, _, live = tables
    want = []
    for copies, revenue, o, c, s, nations, regions in _linked(live):
        nation = s and nations.get(s["s_nationkey"])
        checks = [("no_order", o), ("no_order_date", o and o["o_orderdate"]), ("no_customer", c), ("no_supplier", s),
                  ("other_nation", c and s and c["c_nationkey"] is not None and c["c_nationkey"] == s["s_nationkey"]),
                  ("no_nation", nation), ("no_region", nation and nation["n_regionkey"] in regions)]
        outcome = next((name for name, held in checks if not held), "counted")
        want.append(((o["o_orderdate"].year if o and o["o_orderdate"] else None, outcome), revenue, copies))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in run.revenue_reconciliation_job(spark, folder).collect()}
    assert got == _totals(want)
    assert sum(copies for _, copies in got.values()) == sum(li["copies"] for li in live["lineitem_changes"])


def test_supplier_moves(spark, tables):
    folder, logs, _ = tables
    accepted, last, want = brute.decisions("supplier_changes", logs["supplier_changes"])[0], {}, set()
    for r in brute.distinct(logs["supplier_changes"])[0]:
        if r["op"] == "+" and accepted[r["seq"]]:
            key, nation = r["s_suppkey"], r["s_nationkey"]
            if key in last and last[key] != nation:
                want.add((key, r["seq"], last[key], nation))
            last[key] = nation
    assert {tuple(r) for r in run.supplier_nation_moves(spark, folder).collect()} == want


@pytest.mark.parametrize("chunk", [None, 300])
def test_deletes_under_two_identities(spark, tables, chunk):
    folder, logs, _ = tables
    parents = {"nation_changes": "n_regionkey", "supplier_changes": "s_nationkey", "order_changes": "o_custkey", "lineitem_changes": "l_orderkey"}
    want = set()
    for name, parent in parents.items():
        live = defaultdict(int)
        for r in brute.distinct(logs[name])[0]:
            if name == "order_changes" and not (r["o_orderdate"] and r["o_orderdate"].year == 1994):
                continue
            groups = [("parent", r[parent]), ("row", *(r[c] for c in brute.LOGS[name][1]))]
            if r["op"] == "-":
                want.add((name, r["seq"], r[parent], *(live[g] > 0 for g in groups)))
            for g in groups:
                live[g] = live[g] + 1 if r["op"] == "+" else max(live[g] - 1, 0)
    got = {tuple(r) for r in delete_identity_report(read_logs(spark, folder), rows_per_chunk=chunk).collect()}
    assert got == want and any(p != r for *_, p, r in want)
