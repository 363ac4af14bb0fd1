"""Validity intervals: when each row of a change log was live, and what follows
from joining rows over the time that they share.

An accepted insert makes a row live from its log position on, and the accepted
delete that ends it does so at its own. Inserts and deletes of a key alternate,
so the n-th delete ends the n-th insert; the same pairing is valid for the
equal copies of a line item, as a delete is accepted only while one is live.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import in_year, line_revenue
from ..operators.admission import admitted
from ..operators.scan import CHUNK, chunk_bounds, running_number, with_chunk
from ..sources.logs import CUSTOMER, LINEITEM, NATION, ORDERS, REGION, SPECS, SUPPLIER, LogSpec
from .live import LiveTables, lines_of_year
from .q5 import geography, line_sales, totals


def validity(log: DataFrame, spec: LogSpec, columns: list[str] | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """One row per accepted insert: its ``columns`` (default: all; a key is
    always kept), version (1, 2, ... per key or whole row), valid_from and
    valid_to (null while live)."""
    columns = spec.column_names if columns is None else columns
    kept = list(dict.fromkeys(spec.identity + columns))
    n_rows = log.count()
    bounds = chunk_bounds(log, rows_per_chunk, n_rows, spec.dealt_by)
    accepted = admitted(log.select("seq", "op", *kept), spec, rows_per_chunk=rows_per_chunk, n_rows=n_rows).where("accepted")
    numbered = running_number(with_chunk(accepted, bounds), [*spec.identity, "op"], "version", bool(bounds)).drop(CHUNK)
    inserted = F.col("op") == "+"
    values = [] if not spec.keyed else [F.max(F.when(inserted, F.struct(*columns))).alias("_row")]
    pairs = numbered.groupBy(*spec.identity, "version").agg(
        F.max(F.when(inserted, F.col("seq"))).alias("valid_from"), F.max(F.when(~inserted, F.col("seq"))).alias("valid_to"), *values)
    own = [F.col(c) if not spec.keyed or c == spec.key else F.col(f"_row.{c}").alias(c) for c in dict.fromkeys([*([spec.key] if spec.keyed else []), *columns])]
    return pairs.select(*own, F.col("version").cast("int").alias("version"), "valid_from", "valid_to")


def valid_at(history: DataFrame, position: int) -> DataFrame:
    """The rows of a history that were live right after a log position."""
    return history.where((F.col("valid_from") <= F.lit(position)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(position))))


def change_history(spark: SparkSession, logs: dict[str, DataFrame], path: str, rows_per_chunk: int | None = None) -> DataFrame:
    """Store one history table per keyed log under ``path`` and list the
    versions of all: table_name, row_key, version, valid_from, valid_to."""
    parts = []
    for name, spec in SPECS.items():
        if spec.keyed:
            history = validity(logs[name], spec, rows_per_chunk=rows_per_chunk)
            history.write.mode("overwrite").parquet(f"{path}/{name}")
            parts.append(spark.read.schema(history.schema).parquet(f"{path}/{name}").select(
                F.lit(name).alias("table_name"), F.col(spec.key).cast("long").alias("row_key"), "version", "valid_from", "valid_to"))
    return reduce(DataFrame.unionByName, parts)


def _span(history: DataFrame, name: str) -> DataFrame:
    """A history with its ends as (position, table) in place of its versions."""
    def end(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("seq"), F.lit(name).alias("table_name")))
    return history.select("*", end("valid_from").alias("start"), end("valid_to").alias("stop")).drop("version", "valid_from", "valid_to")


def _together(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join rows for the time that both are live: from the latest start to the earliest stop."""
    right = right.withColumnsRenamed({"start": "_start", "stop": "_stop"})
    shared = left.join(right, F.expr(on)).where("(stop IS NULL OR stop.seq > _start.seq) AND (_stop IS NULL OR _stop.seq > start.seq)")
    return shared.withColumns({"start": F.greatest("start", "_start"), "stop": F.least("stop", "_stop")}).drop("_start", "_stop")


def revenue_change_ledger(logs: dict[str, DataFrame], year: int = 1994, rows_per_chunk: int | None = None) -> DataFrame:
    """What each change added to or took from the standard Q5 revenue of a nation.

    One row per position and nation whose joined rows differ before and after
    it: seq, n_name, table_name, op, revenue_change (exact, null revenues as 0)
    and records_change. Summed up to any position they give the view there.
    """
    def rows(spec: LogSpec, *columns: str, log: DataFrame | None = None) -> DataFrame:
        return _span(validity(logs[spec.name] if log is None else log, spec, list(columns), rows_per_chunk), spec.name)
    lines = lines_of_year(logs[LINEITEM.name], logs[ORDERS.name], year)
    lines = rows(LINEITEM, "l_orderkey", "l_suppkey", "l_extendedprice", "l_discount", log=lines).select(
        "l_orderkey", "l_suppkey", F.coalesce(line_revenue(), F.lit(0)).alias("revenue"), "start", "stop")
    orders = rows(ORDERS, "o_custkey", "o_orderdate").where(in_year("o_orderdate", year))
    sales = _together(lines, _together(orders, rows(CUSTOMER, "c_nationkey"), "o_custkey = c_custkey"), "l_orderkey = o_orderkey")
    places = _together(rows(NATION, "n_name", "n_regionkey"), rows(REGION), "n_regionkey = r_regionkey")
    local = _together(rows(SUPPLIER, "s_nationkey"), places, "s_nationkey = n_nationkey")
    joined = _together(sales, local, "l_suppkey = s_suppkey AND c_nationkey = s_nationkey")
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit("+").alias("op"), F.lit(1).alias("w")),
                   F.struct(F.col("stop").alias("at"), F.lit("-").alias("op"), F.lit(-1).alias("w")))
    booked = joined.select("n_name", "revenue", F.explode(ends).alias("end")).where("end.at IS NOT NULL")
    return booked.groupBy(F.col("end.at.seq").alias("seq"), "n_name", F.col("end.at.table_name").alias("table_name"), F.col("end.op").alias("op")).agg(
        F.sum(F.col("revenue") * F.col("end.w")).cast("decimal(38,4)").alias("revenue_change"),
        F.sum("end.w").cast("long").alias("records_change"))


def homes(log: DataFrame, spec: LogSpec, nation: str, rows_per_chunk: int | None = None) -> DataFrame:
    """The nation of each key by log position: key, nation, since (null from the
    beginning) and until (null for ever).

    A time without a live row belongs to the version that follows it. Versions
    in a row with the same nation are one, so a key that never moved has one row.
    """
    by_time = Window.partitionBy(spec.key).orderBy("valid_from")
    versions = validity(log, spec, [nation], rows_per_chunk)
    last = versions.withColumn("_next", F.lead(F.struct(nation)).over(by_time)).where(
        F.col("_next").isNull() | ~F.col(f"_next.{nation}").eqNullSafe(F.col(nation)))
    return last.select(spec.key, nation, F.lag("valid_to").over(by_time).alias("since"), F.col("valid_to").alias("until"))


def revenue_as_booked(logs: dict[str, DataFrame], live: LiveTables, rows_per_chunk: int | None = None) -> DataFrame:
    """Revenue of live lines per order year and nation, where customer and
    supplier were in that nation when the order was first logged: order_year,
    n_name, revenue, total_records.

    Neither need be live now. One who was not live then counts where they next were.
    """
    def at_home(rows: DataFrame, key: str, spec: LogSpec, nation: str) -> DataFrame:
        places = homes(logs[spec.name], spec, nation, rows_per_chunk).where(F.col(nation).isNotNull())
        return rows.join(places, F.expr(f"{key} = {spec.key} AND (since IS NULL OR booked >= since) AND (until IS NULL OR booked < until)")).drop(
            spec.key, "since", "until")
    # The first insert of a key is always accepted.
    first = logs[ORDERS.name].where("op = '+'").groupBy(F.col("o_orderkey").alias("_order")).agg(F.min("seq").alias("booked"))
    orders = live.orders.where("o_orderdate IS NOT NULL").join(first, F.expr("o_orderkey = _order")).select(
        "o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"), "booked")
    sold = line_sales(live).join(at_home(orders, "o_custkey", CUSTOMER, "c_nationkey"), F.expr("l_orderkey = o_orderkey"))
    local = at_home(sold, "l_suppkey", SUPPLIER, "s_nationkey").where("s_nationkey = c_nationkey")
    named = local.join(geography(live), F.expr("s_nationkey = n_nationkey"))
    return totals(named, ["order_year", "n_name"])
