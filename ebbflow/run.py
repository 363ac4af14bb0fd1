"""Ready-to-run queries.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns the result DataFrame.  Jobs that must store
tables or text write them under a fresh folder of the shared checkpoint
directory (``spark.checkpoint.dir``) and return what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.admission import live_rows
from .plans import changes, estimates, exports, feed_jobs, history, links, q5, views
from .plans.live import load_live, live_tables
from .session import job_dir
from .sources import feed as fd
from .sources.logs import CUSTOMER, LINEITEM, NATION, ORDERS, REGION, SUPPLIER, read_log, read_logs
from .sources.sinks import render_lines, write_feed_text
from .streaming import jobs as stream_jobs

YEAR = 1994


# --- Q5 and its variants -------------------------------------------------------------

def q5_standard(spark: SparkSession, data_dir: str, year: int = YEAR, region: str | None = None) -> DataFrame:
    """Standard Q5: revenue per nation from local suppliers, on live rows."""
    return q5.q5_standard(load_live(spark, data_dir, year=year), year, region)


def q5_asia(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Q5 for the nations of region ASIA."""
    return q5.q5_standard(load_live(spark, data_dir, year=year), year, "ASIA")


def q5_america(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Q5 for the nations of region AMERICA (exact name)."""
    return q5.q5_standard(load_live(spark, data_dir, year=year), year, "AMERICA")


def q5_nation_only(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Q5 where a line counts once per live supplier of its customer's nation."""
    return q5.nation_pairs(load_live(spark, data_dir, year=year), year, "nation")


def q5_as_wired(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Q5 with the customer key compared to the supplier's nation key."""
    return q5.nation_pairs(load_live(spark, data_dir, year=year), year, "custkey")


def revenue_by_nation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return q5.revenue_by_nation_year(load_live(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.revenue_by_region(load_live(spark, data_dir, year=year), year)


def nation_segment_revenue(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.nation_segment_revenue(load_live(spark, data_dir, year=year), year)


def supplier_local_revenue(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.supplier_local_revenue(load_live(spark, data_dir, year=year), year)


def top_suppliers_per_nation(spark: SparkSession, data_dir: str, year: int = YEAR, k: int = 3) -> DataFrame:
    return q5.top_suppliers_per_nation(load_live(spark, data_dir, year=year), year, k)


def avg_revenue_by_nation(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.avg_revenue_by_nation(load_live(spark, data_dir, year=year), year)


def nation_revenue_ranking(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.nation_revenue_ranking(load_live(spark, data_dir, year=year), year)


def report_statistics(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.report_statistics(load_live(spark, data_dir, year=year), year)


def report_ranking(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.report_ranking(load_live(spark, data_dir, year=year), year)


def revenue_by_order_priority(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return q5.revenue_by_order_priority(load_live(spark, data_dir, year=year, more=("o_orderpriority",)), year)


def nation_trade_matrix(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Revenue between every supplier nation and customer nation."""
    return q5.nation_trade_matrix(load_live(spark, data_dir, year=year), year)


def revenue_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live line item counted in Q5 revenue or left out for a reason; those left out are stored."""
    outcomes = q5.line_outcomes(load_live(spark, data_dir))
    path = job_dir(spark, "revenue_reconciliation_job")
    outcomes.write.partitionBy("outcome").parquet(path)
    return q5.reconciled(spark.read.schema(outcomes.schema).parquet(path))


def net_revenue_unguarded(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return views.net_revenue_unguarded(read_logs(spark, data_dir), year)


# --- Joins between live tables --------------------------------------------------------

def join_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.join_customer_orders(load_live(spark, data_dir, tables=(CUSTOMER, ORDERS)))


def join_orders_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.join_orders_lineitem(load_live(spark, data_dir, tables=(ORDERS, LINEITEM)))


def join_region_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.join_region_nation(load_live(spark, data_dir, tables=(REGION, NATION)))


def join_nation_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.join_nation_supplier(load_live(spark, data_dir, tables=(REGION, NATION, SUPPLIER)))


def customer_order_lines(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Net customer-order-line rows of a year, computed in batch."""
    return links.customer_order_lines(load_live(spark, data_dir, year=year), year)


# --- Admission, replays and change reports --------------------------------------------

def guard_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.guard_unique_key(read_log(spark, data_dir, CUSTOMER.name))


def guard_orphan_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.guard_orphan_deletes(read_log(spark, data_dir, LINEITEM.name))


def redelivery_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the line-item log with each position once; report seq, op, copies."""
    log = read_log(spark, data_dir, LINEITEM.name)
    out = out_dir or job_dir(spark, "redelivery_dedupe")
    changes.deduplicated_log(log).write.mode("overwrite").parquet(out)
    return changes.redelivery_dedupe(log)


def guard_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.guard_drop_report(read_logs(spark, data_dir))


def changelog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.changelog_stats(read_logs(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str, allowed_seconds: int = 3600) -> DataFrame:
    return changes.late_change_report(read_logs(spark, data_dir), allowed_seconds)


def customer_nation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.nation_moves(read_log(spark, data_dir, CUSTOMER.name), CUSTOMER, "c_nationkey")


def supplier_nation_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.nation_moves(read_log(spark, data_dir, SUPPLIER.name), SUPPLIER, "s_nationkey")


def delete_identity_report(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Which deletes pass when matched by parent key, and which when matched by whole row."""
    return changes.delete_identity_report(read_logs(spark, data_dir), year)


def filter_order_date(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return changes.filter_order_date(read_log(spark, data_dir, ORDERS.name), year)


def filter_region_name(spark: SparkSession, data_dir: str, name: str = "AMERICA") -> DataFrame:
    return changes.filter_region_name(read_log(spark, data_dir, "region_changes"), name)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.line_revenue_changes(read_log(spark, data_dir, LINEITEM.name))


# --- Orphans and arrival order ---------------------------------------------------------

def orphan_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = {t.name: read_log(spark, data_dir, t.name) for t in (ORDERS, LINEITEM)}
    return links.orphan_line_items(live_tables(logs), logs[ORDERS.name])


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.orphan_orders(load_live(spark, data_dir, tables=(CUSTOMER, ORDERS)))


def children_before_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.children_before_parents(read_log(spark, data_dir, ORDERS.name),
                                         read_log(spark, data_dir, LINEITEM.name))


def hot_supplier_report(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    lines = live_rows(read_log(spark, data_dir, LINEITEM.name), LINEITEM)
    return links.hot_supplier_report(lines, threshold)


# --- Live tables, snapshots and views over time ---------------------------------------

def changelog_snapshot(spark: SparkSession, data_dir: str, as_of: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Live line items with copies (optionally as of a position), stored as a
    table that later changes can start from."""
    snap = live_rows(read_log(spark, data_dir, LINEITEM.name), LINEITEM, as_of)
    out = out_dir or job_dir(spark, "changelog_snapshot")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _current(spark: SparkSession, data_dir: str, spec, as_of: int | None, batches: int) -> DataFrame:
    """Build the current table by merging the log in ``batches`` seq ranges."""
    log = read_log(spark, data_dir, spec.name)
    if as_of is not None:
        log = log.where(F.col("seq") <= F.lit(as_of))
    table = views.CurrentTable(spark, job_dir(spark, f"current_{spec.tag}"), spec)
    cuts = log.approxQuantile("seq", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    lo = None
    for hi in [int(c) for c in cuts] + [None]:
        part = log
        if lo is not None:
            part = part.where(F.col("seq") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("seq") <= F.lit(hi))
        table.merge(part)
        lo = hi
    rows, _ = table.read()
    if rows is None:
        return live_rows(log.limit(0), spec)
    return rows.select("seq", *spec.column_names)


def current_customers(spark: SparkSession, data_dir: str, as_of: int | None = None, batches: int = 2) -> DataFrame:
    return _current(spark, data_dir, CUSTOMER, as_of, batches)


def current_suppliers(spark: SparkSession, data_dir: str, as_of: int | None = None, batches: int = 2) -> DataFrame:
    return _current(spark, data_dir, SUPPLIER, as_of, batches)


def current_orders(spark: SparkSession, data_dir: str, as_of: int | None = None, batches: int = 2) -> DataFrame:
    return _current(spark, data_dir, ORDERS, as_of, batches)


def current_nations(spark: SparkSession, data_dir: str, as_of: int | None = None, batches: int = 2) -> DataFrame:
    return _current(spark, data_dir, NATION, as_of, batches)


def snapshot_compaction(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    return views.snapshot_compaction(spark, read_logs(spark, data_dir), job_dir(spark, "snapshot_compaction"), as_of)


def revenue_view_as_of(spark: SparkSession, data_dir: str, as_of: int | None = None, year: int = YEAR) -> DataFrame:
    """Standard Q5 as the logs stood at ``as_of`` (default: the last position)."""
    return views.revenue_view_as_of(read_logs(spark, data_dir), as_of, year)


def revenue_view_epochs(spark: SparkSession, data_dir: str, cuts: list[int] | None = None,
                        year: int = YEAR) -> DataFrame:
    """Standard Q5 after each cut point (default: four even cuts of the log)."""
    logs = read_logs(spark, data_dir)
    cuts = cuts or views.even_cuts(logs, 4)
    return views.revenue_view_epochs(spark, logs, cuts, job_dir(spark, "revenue_view_epochs"), year)


def view_change_feed(spark: SparkSession, data_dir: str, cuts: list[int] | None = None,
                     year: int = YEAR) -> DataFrame:
    logs = read_logs(spark, data_dir)
    cuts = cuts or views.even_cuts(logs, 4)
    ep = views.revenue_view_epochs(spark, logs, cuts, job_dir(spark, "view_change_feed"), year)
    return views.view_change_feed(ep, len(cuts))


def change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each row of the keyed tables was live, stored as one history table per log."""
    return history.change_history(spark, read_logs(spark, data_dir), job_dir(spark, "change_history_job"))


def revenue_change_ledger(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The Q5 revenue that each change added to or took from each nation."""
    return history.revenue_change_ledger(read_logs(spark, data_dir), year)


def revenue_as_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local-supplier revenue by where customer and supplier were when the order was first logged."""
    return history.revenue_as_booked(read_logs(spark, data_dir), load_live(spark, data_dir))


def net_changes_job(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Export what changed in the six tables since the last export under ``out_dir``."""
    return exports.export_changes(spark, read_logs(spark, data_dir), out_dir or job_dir(spark, "net_changes_job"), start, end)


# --- The text change feed ----------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/feed_lines.parquet").select("line_id", "line")


def changelog_route(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route feed lines by exact tag, stored partitioned by tag: line_id, tag."""
    return feed_jobs.route_feed(spark, _feed(spark, data_dir), out_dir or job_dir(spark, "changelog_route"))


def _ingest(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    return feed_jobs.ingest_table(spark, _feed(spark, data_dir), tag, job_dir(spark, f"ingest_{tag}"))


def ingest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "region")


def ingest_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "nation")


def ingest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "supplier")


def ingest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "customer")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "orders")


def ingest_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "lineitem")


def feed_quarantine(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rejected feed lines with their reason, written to a quarantine table;
    ``strict`` fails the run on the first reject instead."""
    out = job_dir(spark, "feed_quarantine")
    parsed = fd.parse_feed(_feed(spark, data_dir))
    rejects = fd.quarantine(fd.strict(parsed) if strict else parsed)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.schema(rejects.schema).parquet(f"{out}/rejects")


def order_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.order_date_repair(fd.parse_feed(_feed(spark, data_dir)))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.reject_summary(fd.parse_feed(_feed(spark, data_dir)))


def changelog_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_jobs.ingest_feed(spark, _feed(spark, data_dir), job_dir(spark, "changelog_ingest_job"))


def feed_q5_standard_job(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return feed_jobs.feed_revenue(spark, _feed(spark, data_dir), job_dir(spark, "feed_q5_standard_job"),
                                  year, "standard")


def changelog_nation_revenue_job(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    return feed_jobs.feed_revenue(spark, _feed(spark, data_dir), job_dir(spark, "changelog_nation_revenue_job"),
                                  year, "nation")


def changelog_render_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render the six typed logs as feed lines and write them in seq order."""
    lines = render_lines(read_logs(spark, data_dir))
    write_feed_text(lines, out_dir or job_dir(spark, "changelog_render_text"))
    return lines


# --- Streaming jobs (run to the end of bounded inputs) -------------------------------------

def stream_guard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted changes of the six logs, admitted with keyed state as they stream."""
    return stream_jobs.stream_guard_job(spark, data_dir, job_dir(spark, "stream_guard_job"))


def revenue_view_stream_job(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Net revenue per nation maintained while all six logs stream in."""
    return stream_jobs.revenue_view_stream_job(spark, data_dir, job_dir(spark, "revenue_view_stream_job"), year)


def stream_view_recovery(spark: SparkSession, data_dir: str, year: int = YEAR, as_of: int | None = None) -> DataFrame:
    """The maintained view restarted from stored live rows, beside the view over the full logs."""
    return stream_jobs.stream_view_recovery(spark, data_dir, job_dir(spark, "stream_view_recovery"), year, as_of)


def revenue_final_stream_job(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Revenue per nation emitted once at the end of bounded change streams."""
    return stream_jobs.revenue_final_stream_job(spark, data_dir, job_dir(spark, "revenue_final_stream_job"), year)


def stream_join_changes(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Weighted joined changes of the six streams, netted per joined row."""
    return stream_jobs.stream_join_changes(spark, data_dir, job_dir(spark, "stream_join_changes"), year)


def timed_ranking_flush(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Ranked (nation, revenue) pairs flushed every 500 ms after arrivals."""
    return stream_jobs.timed_ranking_flush(spark, data_dir, job_dir(spark, "timed_ranking_flush"), year)


def stream_view_changes(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Per micro-batch, the nations whose maintained revenue changed."""
    return stream_jobs.stream_view_changes(spark, data_dir, job_dir(spark, "stream_view_changes"), year)


def customer_order_line_tap(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """The customer-order-line change stream printed to the console as it
    runs; returns its net per distinct key values."""
    return stream_jobs.customer_order_line_tap(spark, data_dir, job_dir(spark, "customer_order_line_tap"), year)


def stream_dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log position of the six logs once, as they stream."""
    return stream_jobs.stream_dedupe_changes(spark, data_dir, job_dir(spark, "stream_dedupe_changes"))


def stream_late_rows(spark: SparkSession, data_dir: str, allowed_seconds: int = 3600) -> DataFrame:
    """Late change rows flagged as the logs stream in."""
    return stream_jobs.stream_late_rows(spark, data_dir, job_dir(spark, "stream_late_rows"), allowed_seconds)


def stream_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table kept by merging each micro-batch."""
    return stream_jobs.stream_current_customers(spark, data_dir, job_dir(spark, "stream_current_customers"))


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text feed ingested continuously into typed and reject tables."""
    return stream_jobs.stream_ingest_job(spark, data_dir, job_dir(spark, "stream_ingest_job"))


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of rejected feed lines per tag and reason."""
    return stream_jobs.stream_reject_counts(spark, data_dir, job_dir(spark, "stream_reject_counts"))


# --- Estimates ---------------------------------------------------------------------------------

def approx_distinct_customers_by_nation(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Distinct customers per nation among standard Q5 rows, by sketch."""
    return estimates.approx_distinct_customers_by_nation(load_live(spark, data_dir, year=year), year)


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Median and 90th percentile of line revenue per nation."""
    return estimates.approx_line_revenue_quantiles(load_live(spark, data_dir, year=year), year)


def approx_hot_suppliers(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Suppliers carrying at least 1% of line-item change rows, in one pass."""
    return estimates.approx_hot_suppliers(read_log(spark, data_dir, LINEITEM.name), threshold)


def sampled_revenue_by_nation(spark: SparkSession, data_dir: str, year: int = YEAR,
                              fraction: float = 0.1) -> DataFrame:
    """Standard Q5 revenue per nation from a sample of line items, with a confidence interval."""
    return estimates.sampled_revenue_by_nation(load_live(spark, data_dir, year=year), year, fraction)
