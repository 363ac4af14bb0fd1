"""Plan shape of the flagship query: no Python in the plan, pruned scans."""

import re

from ebbflow import run


def test_q5_plan_stays_in_the_jvm_and_prunes_columns(spark, data_root):
    df = run.q5_standard(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    customer = [s for s in schemas if "c_custkey" in s]
    assert customer and all("c_comment" not in s and "c_address" not in s for s in customer)
    orders = [s for s in schemas if "o_orderkey" in s]
    assert orders and all("o_comment" not in s for s in orders)
    assert df.count() > 0


def test_top_k_limits_rows_before_the_shuffle(spark, data_root):
    df = run.top_suppliers_per_nation(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
    ranks = {}
    for r in df.collect():
        ranks.setdefault(r.n_name, []).append(r.rank)
    assert ranks and all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in ranks.values())


def test_line_items_are_shuffled_once(spark, data_root):
    df = run.q5_standard(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    first = plan[:plan.index("Initial Plan")] if "Initial Plan" in plan else plan
    assert len(re.findall(r"Exchange hashpartitioning\(l_(?:orderkey|partkey)[^\n]*", first)) == 1


def test_line_items_of_other_years_are_left_out_before_the_shuffle(spark, data_root):
    df = run.q5_standard(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    lines = plan[plan.index("RepartitionByExpression [l_orderkey"):]
    assert "LeftSemi, (l_orderkey" in lines[:lines.index("l_extendedprice", lines.index("Relation"))]
