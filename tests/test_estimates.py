"""Estimates checked against exact answers within their stated error."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ebbflow import run
from ebbflow.operators.approx import heavy_hitters, weighted_quantiles
from ebbflow.plans.estimates import sampled_revenue_by_nation
from ebbflow.plans.live import load_live
from tests import brute


def test_distinct_customers_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = brute.joined(brute.live_tables(brute.load(d)), 1994)
    exact = defaultdict(set)
    for r in rows:
        exact[r["n_name"]].add(r["c_custkey"])
    got = {r.n_name: r.est_customers for r in run.approx_distinct_customers_by_nation(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_quantile_ranks_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = brute.joined(brute.live_tables(brute.load(d)), 1994)
    vals = defaultdict(list)
    for r in rows:
        if r["revenue"] is not None:
            vals[r["n_name"]] += [float(r["revenue"])] * r["copies"]
    got = {r.n_name: (r.p50, r.p90) for r in run.approx_line_revenue_quantiles(spark, d).collect()}
    assert set(got) == set(vals)
    for k, vs in vals.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[k]):
            want = math.ceil(q * n)
            lo = sum(1 for x in vs if x < v - 1e-9) + 1
            hi = sum(1 for x in vs if x <= v + 1e-9)
            assert lo - 0.01 * n <= want <= hi + 0.01 * n


def test_weighted_quantiles_small(spark):
    # made-up values with weights, including repeats and a zero
    data = [("a", 0.0, 1), ("a", 1.5, 3), ("a", 2.0, 1), ("a", 100.0, 5), ("b", 7.0, 2)]
    df = spark.createDataFrame(data, "g string, v double, w long")
    got = {(r.g, r.q): r.v for r in weighted_quantiles(df, "g", "v", "w", [0.5, 0.9]).collect()}
    # a: sorted with weights 0,1.5,1.5,1.5,2,100x5 (n=10): rank 5 -> 2.0, rank 9 -> 100
    assert got == {("a", 0.5): 2.0, ("a", 0.9): 100.0, ("b", 0.5): 7.0, ("b", 0.9): 7.0}


def test_hot_suppliers_meet_error_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    col = pq.read_table(f"{d}/lineitem_changes.parquet", columns=["l_suppkey"]).column(0).to_pylist()
    counts = Counter(x for x in col if x is not None)
    total = sum(counts.values())
    got = {r.l_suppkey: r.est_share for r in run.approx_hot_suppliers(spark, d).collect()}
    for k, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert k in got
        if share < 0.009:
            assert k not in got
        if k in got:
            assert abs(got[k] - share) <= 0.001
    assert got


def test_heavy_hitters_with_tiny_summaries(spark):
    # one hot key among many distinct ones, summarized with few counters
    rows = [(7,)] * 400 + [(i,) for i in range(1000, 1600)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    got = {r.key: r.est_share for r in heavy_hitters(df, "k", 0.2, k=50).collect()}
    assert set(got) == {7} and abs(got[7] - 0.4) <= 1 / 51


def test_full_sample_equals_exact_revenue(spark, data_root):
    d = f"{data_root}/sf0.001"
    live = load_live(spark, d)
    est = {r.n_name: (r.est_revenue, r.ci_low, r.ci_high) for r in
           sampled_revenue_by_nation(live, 1994, fraction=1.0).collect()}
    exact = {r.n_name: float(r.revenue) for r in run.q5_standard(spark, d).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k][0] - v) < 0.01 and abs(est[k][2] - est[k][1]) < 1e-6
    again = sorted(tuple(r) for r in run.sampled_revenue_by_nation(spark, d).collect())
    assert again == sorted(tuple(r) for r in run.sampled_revenue_by_nation(spark, d).collect())
