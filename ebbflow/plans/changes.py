"""Reports over individual changes: admission decisions, replays, late rows,
filters and per-log statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import in_year, line_revenue
from ..operators.admission import admitted, bag_decisions, chunked_changes, dedupe_copies, live_rows
from ..operators.scan import CHUNK, chunk_bounds, previous_value, running_max_before, with_chunk
from ..sources.logs import CUSTOMER, LINEITEM, NATION, ORDERS, REGION, SPECS, SUPPLIER, LogSpec


def guard_unique_key(customer_log: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Each customer change with whether it is admitted: seq, c_custkey, op, accepted."""
    d = admitted(customer_log.select("seq", "op", "c_custkey"), CUSTOMER, rows_per_chunk=rows_per_chunk)
    return d.select("seq", "c_custkey", "op", "accepted")


def guard_orphan_deletes(lineitem_log: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Each line-item change with whether it is admitted: seq, op, accepted."""
    return admitted(lineitem_log.drop("changed_at"), LINEITEM, rows_per_chunk=rows_per_chunk).select("seq", "op", "accepted")


def redelivery_dedupe(log: DataFrame) -> DataFrame:
    """One row per log position: seq, op, copies (rows that carried it)."""
    return dedupe_copies(log.select("seq", "op")).select("seq", "op", F.col("copies").cast("long"))


def deduplicated_log(log: DataFrame) -> DataFrame:
    """The log itself with each position once (the first copy's values)."""
    return dedupe_copies(log).drop("copies").select(*log.columns)


def filter_order_date(order_log: DataFrame, year: int = 1994) -> DataFrame:
    """Order change rows of a year, every copy, inserts and deletes alike."""
    return order_log.where(in_year("o_orderdate", year)).select("seq", "op", "o_orderkey", "o_orderdate")


def filter_region_name(region_log: DataFrame, name: str = "AMERICA") -> DataFrame:
    """The live region whose name equals ``name`` exactly."""
    live = live_rows(region_log, REGION)
    return live.where(F.col("r_name") == F.lit(name)).select("r_regionkey", "r_name")


def line_revenue_changes(lineitem_log: DataFrame) -> DataFrame:
    """Every line-item change row with its exact discounted price."""
    return lineitem_log.select("seq", "op", "l_orderkey", "l_linenumber", line_revenue().alias("revenue"))


def late_changes(log: DataFrame, table_name: str, allowed_seconds: int = 3600,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Rows whose ``changed_at`` is more than the allowed lateness earlier than
    the latest ``changed_at`` among the log's earlier positions.

    The running maximum is a scan in seq order over the whole log, run per
    seq chunk with chunk maxima carried forward.
    """
    d, chunked = chunked_changes(log.where(F.col("changed_at").isNotNull()), None, rows_per_chunk)
    d = d.withColumn("_t", F.unix_micros("changed_at"))
    d = running_max_before(d, "_t", "_tmax", chunked)
    lag_us = F.col("_tmax") - F.col("_t")
    return (d.where(lag_us > F.lit(allowed_seconds * 1_000_000))
            .select(F.lit(table_name).alias("table_name"), "seq",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds")))


def late_change_report(logs: dict[str, DataFrame], allowed_seconds: int = 3600,
                       rows_per_chunk: int | None = None) -> DataFrame:
    parts = [late_changes(logs[n], n, allowed_seconds, rows_per_chunk) for n in SPECS]
    return reduce(DataFrame.unionByName, parts)


def _decisions(log: DataFrame, name: str, rows_per_chunk: int | None) -> DataFrame:
    spec = SPECS[name]
    return admitted(log.select("seq", "op", *spec.identity), spec, rows_per_chunk=rows_per_chunk).withColumn("table_name", F.lit(name))


def guard_drop_report(logs: dict[str, DataFrame], rows_per_chunk: int | None = None) -> DataFrame:
    """Every change the live-row rules discard: seq, reason, table_name, op, rows."""
    copies = F.when(F.col("copies") > 1, F.struct(
        F.lit("repeated_copy").alias("reason"), (F.col("copies") - 1).cast("long").alias("rows")))
    ignored = F.when(~F.col("accepted") & F.col("op").isin("+", "-"), F.struct(
        F.when(F.col("op") == "+", F.lit("insert_of_live_key")).otherwise(F.lit("delete_of_absent_row")).alias("reason"),
        F.lit(1).cast("long").alias("rows")))
    decided = reduce(DataFrame.unionByName, [
        _decisions(logs[name], name, rows_per_chunk).select("seq", "table_name", "op", "copies", "accepted") for name in SPECS])
    found = decided.select("seq", "table_name", "op", F.explode(F.array(copies, ignored)).alias("_drop")).where("_drop IS NOT NULL")
    return found.select("seq", "_drop.reason", "table_name", "op", "_drop.rows")


def changelog_stats(logs: dict[str, DataFrame], rows_per_chunk: int | None = None) -> DataFrame:
    """Per log: rows, seqs, inserts, deletes, applied, ignored, live_rows; an
    empty log has a row of zeros."""
    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1)).cast("long")
    inserted, deleted, accepted = F.col("op") == "+", F.col("op") == "-", F.col("accepted")
    parts = []
    for name in SPECS:
        parts.append(_decisions(logs[name], name, rows_per_chunk).agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("seqs"),
            number(inserted).alias("inserts"), number(deleted).alias("deletes"),
            number(accepted).alias("applied"), number(~accepted).alias("ignored"),
            # an applied insert adds a live row and an applied delete takes one away
            (number(accepted & inserted) - number(accepted & deleted)).alias("live_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def nation_moves(log: DataFrame, spec: LogSpec, nation: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Admitted re-inserts of a key whose nation differs from the key's previous
    admitted insert (null is a value of its own): the key, seq, from_nation, to_nation."""
    n_rows = log.count()
    bounds = chunk_bounds(log, rows_per_chunk, n_rows, spec.key)
    d = admitted(log.select("seq", "op", spec.key, nation), spec, rows_per_chunk=rows_per_chunk, n_rows=n_rows)
    ins = d.where(F.col("accepted") & (F.col("op") == "+")).select("seq", "op", spec.key, nation)
    ins = with_chunk(ins, bounds).withColumn("_nat", F.struct(F.col(nation).alias("n")))
    ins = previous_value(ins, [spec.key], "_nat", "_prev", bool(bounds))
    moved = F.col("_prev").isNotNull() & ~F.col("_prev.n").eqNullSafe(F.col(nation))
    return ins.where(moved).select(spec.key, "seq", F.col("_prev.n").alias("from_nation"), F.col(nation).alias("to_nation"))


#: The key of its parent that each child table refers to.
PARENT_KEYS = {NATION: "n_regionkey", SUPPLIER: "s_nationkey", ORDERS: "o_custkey", LINEITEM: "l_orderkey"}


def delete_identity_report(logs: dict[str, DataFrame], year: int = 1994, rows_per_chunk: int | None = None) -> DataFrame:
    """Each delete of a child table under two ways to match it with an insert.

    A delete passes while accepted inserts outnumber accepted deletes in its
    group. Grouped by parent key, a delete of a row that never existed passes if
    the parent has another child; grouped by whole row, it doesn't. Only orders
    dated in ``year`` count. Returns table_name, seq, parent_key, by_parent, by_row.
    """
    parts = []
    for spec, parent in PARENT_KEYS.items():
        log = logs[spec.name].select("seq", "op", *spec.column_names)
        if spec is ORDERS:
            log = log.where(in_year("o_orderdate", year))
        # Equal rows have the same parent, so both ways are judged after one shuffle.
        changes, chunked = chunked_changes(log, rows_per_chunk=rows_per_chunk, dealt_by=parent)
        rows = bag_decisions(changes, spec.column_names, chunked).select("seq", "op", parent, CHUNK, F.col("accepted").alias("by_row"))
        both = bag_decisions(rows, [parent], chunked).where("op = '-'")
        parts.append(both.select(F.lit(spec.name).alias("table_name"), "seq", F.col(parent).cast("long").alias("parent_key"),
                                 F.col("accepted").alias("by_parent"), "by_row"))
    return reduce(DataFrame.unionByName, parts)
