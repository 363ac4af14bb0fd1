"""How the scans over change logs grow: each log is shuffled once, and more rows
mean more tasks, not larger ones."""

import re

import pytest

from ebbflow.operators import scan
from ebbflow.operators.admission import live_rows
from ebbflow.plans import changes, links, q5, views
from ebbflow.plans.live import live_tables
from ebbflow.sources.logs import LINEITEM, SPECS

#: Each report with its number of shuffles by key when no key has many changes.
REPORTS = {
    "children_before_parents": (lambda logs: links.children_before_parents(logs["order_changes"], logs["lineitem_changes"], 50), 2),
    "delete_identity_report": (lambda logs: changes.delete_identity_report(logs, 1994, 150), 4),
    "changelog_stats": (lambda logs: changes.changelog_stats(logs, 50), 6),
    "guard_drop_report": (lambda logs: changes.guard_drop_report(logs, 50), 6),
    "guard_orphan_deletes": (lambda logs: changes.guard_orphan_deletes(logs["lineitem_changes"], 50), 1),
}

#: Queries over live line items.
LIVE = {
    "changelog_snapshot": lambda logs: live_rows(logs["lineitem_changes"], LINEITEM),
    "orphan_line_items": lambda logs: links.orphan_line_items(live_tables(logs), logs["order_changes"]),
    "hot_supplier_report": lambda logs: links.hot_supplier_report(live_rows(logs["lineitem_changes"].where("op = '+'"), LINEITEM)),
    "join_orders_lineitem": lambda logs: links.join_orders_lineitem(live_tables(logs)),
    "revenue_by_nation_year": lambda logs: q5.revenue_by_nation_year(live_tables(logs)),
    "snapshot_compaction": lambda logs: views.advance(logs, None, None, 10_000, all_columns=True).lineitem,
    "revenue_view_as_of": lambda logs: views.revenue_view_as_of(logs, 10_000),
    "revenue_reconciliation_job": lambda logs: q5.line_outcomes(live_tables(logs)),
}


@pytest.fixture(scope="module")
def logs(spark):
    """200 rows for each log, inserted and then deleted, none with more than 20 changes a parent."""
    made = {}
    for start, (name, spec) in enumerate(SPECS.items()):
        names = spec.column_names
        numbers = {c for c, t in spec.columns if t in ("int", "bigint")}
        rows = [(1000 * start + i, None, "+-"[i // 100], *(i % 100 if c in numbers else None for c in names)) for i in range(200)]
        made[name] = spark.createDataFrame(rows, spec.schema())
    return made


@pytest.mark.parametrize("name", REPORTS)
def test_each_log_is_shuffled_once(logs, name):
    report, shuffles = REPORTS[name]
    plan = report(logs)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == shuffles
    assert "Join" not in plan


def test_more_rows_are_dealt_over_more_tasks(logs, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 10, raising=False)
    assert live_rows(logs["lineitem_changes"], LINEITEM).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("name", LIVE)
def test_tasks_over_line_items_grow_in_number(logs, monkeypatch, name):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 5, raising=False)
    plan = LIVE[name](logs)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(l_orderkey#\d+L, (\d+)\)", plan)]
    assert tasks and min(tasks) >= 20


def test_a_key_with_many_changes_is_split(spark):
    rows = [(i, None, "+", 1, *[None] * 15) for i in range(60)]
    log = spark.createDataFrame(rows, LINEITEM.schema())
    assert scan.chunk_bounds(log, 50, None, "l_orderkey") and not scan.chunk_bounds(log, 60, None, "l_orderkey")
    assert [r.copies for r in live_rows(log, LINEITEM, rows_per_chunk=50).collect()] == [60]
