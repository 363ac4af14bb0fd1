"""Plain-Python versions of the live-row rules and reports, used as an
independent check of the Spark queries on small tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq

LOGS = {
    "region_changes": ("r_regionkey", ["r_regionkey", "r_name", "r_comment"]),
    "nation_changes": ("n_nationkey", ["n_nationkey", "n_name", "n_regionkey", "n_comment"]),
    "supplier_changes": ("s_suppkey", ["s_suppkey", "s_name", "s_address", "s_nationkey", "s_phone", "s_acctbal", "s_comment"]),
    "customer_changes": ("c_custkey", ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment"]),
    "order_changes": ("o_orderkey", ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk", "o_shippriority", "o_comment"]),
    "lineitem_changes": (None, ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment"]),
}


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def load(data_dir: str) -> dict[str, list[dict]]:
    out = {}
    for name in LOGS:
        t = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()
        out[name] = sorted(t, key=lambda r: r["seq"])
    return out


def distinct(rows):
    seen, out, copies = set(), [], defaultdict(int)
    for r in rows:
        copies[r["seq"]] += 1
        if r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out, copies


def decisions(name, rows):
    """seq -> accepted, and the live rows at the end."""
    key, cols = LOGS[name]
    rows, _ = distinct(rows)
    acc = {}
    if key is not None:
        live = {}
        for r in rows:
            k = r[key]
            if r["op"] == "+" and k not in live:
                live[k] = r
                acc[r["seq"]] = True
            elif r["op"] == "-" and k in live:
                del live[k]
                acc[r["seq"]] = True
            else:
                acc[r["seq"]] = False
        return acc, list(live.values())
    counts = defaultdict(int)
    for r in rows:
        ident = tuple(r[c] for c in cols)
        if r["op"] == "+":
            counts[ident] += 1
            acc[r["seq"]] = True
        elif r["op"] == "-" and counts[ident] > 0:
            counts[ident] -= 1
            acc[r["seq"]] = True
        else:
            acc[r["seq"]] = False
    live = [dict(zip(cols, ident), copies=n) for ident, n in counts.items() if n > 0]
    return acc, live


def live_tables(logs):
    return {name: decisions(name, rows)[1] for name, rows in logs.items()}


def money(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def joined(live, year=None):
    """Standard Q5 joined rows as dicts (nation, region, supplier, customer, order date, revenue, copies)."""
    regions = {r["r_regionkey"]: r for r in live["region_changes"]}
    nations = {n["n_nationkey"]: n for n in live["nation_changes"] if n["n_regionkey"] in regions}
    supp = {s["s_suppkey"]: s for s in live["supplier_changes"]}
    cust = {c["c_custkey"]: c for c in live["customer_changes"]}
    orders = {o["o_orderkey"]: o for o in live["order_changes"]}
    out = []
    for li in live["lineitem_changes"]:
        o = orders.get(li["l_orderkey"])
        if o is None or o["o_orderdate"] is None or (year is not None and o["o_orderdate"].year != year):
            continue
        c = cust.get(o["o_custkey"])
        s = supp.get(li["l_suppkey"])
        if c is None or s is None or c["c_nationkey"] is None or s["s_nationkey"] != c["c_nationkey"]:
            continue
        n = nations.get(s["s_nationkey"])
        if n is None:
            continue
        rev = None if li["l_discount"] is None or li["l_extendedprice"] is None else \
            li["l_extendedprice"] * (1 - li["l_discount"])
        out.append(dict(n_name=n["n_name"], r_name=regions[n["n_regionkey"]]["r_name"], s_suppkey=s["s_suppkey"],
                        c_custkey=c["c_custkey"], o_orderdate=o["o_orderdate"], revenue=rev, copies=li["copies"]))
    return out
