"""Live rows of all six change logs, as the Q5 queries consume them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import in_year
from ..operators.admission import live_rows
from ..operators.scan import row_counts
from ..sources.logs import CUSTOMER, LINEITEM, NATION, ORDERS, REGION, SUPPLIER, read_log, read_logs


@dataclass
class LiveTables:
    """Live rows per table; keyed tables one row per key, line items with copies."""
    region: DataFrame
    nation: DataFrame
    supplier: DataFrame
    customer: DataFrame
    orders: DataFrame
    lineitem: DataFrame


# Columns of the keyed tables that the revenue queries use.
QUERY_COLUMNS = {
    REGION.name: ["r_regionkey", "r_name"],
    NATION.name: ["n_nationkey", "n_name", "n_regionkey"],
    SUPPLIER.name: ["s_suppkey", "s_nationkey"],
    CUSTOMER.name: ["c_custkey", "c_nationkey", "c_mktsegment"],
    ORDERS.name: ["o_orderkey", "o_custkey", "o_orderdate"],
}


def lines_of_year(lines: DataFrame, orders: DataFrame, year: int) -> DataFrame:
    """Line-item changes of orders that were ever dated in the year. An order's
    key is part of a line's identity, so whole histories stay or go."""
    dated = orders.where(in_year("o_orderdate", year)).select("o_orderkey").distinct()
    return lines.join(dated, lines["l_orderkey"] == dated["o_orderkey"], "left_semi")


def live_tables(logs: dict[str, DataFrame], as_of: int | None = None, rows_per_chunk: int | None = None,
                all_columns: bool = False, year: int | None = None, more: tuple = ()) -> LiveTables:
    """Apply the admission rules to each log (optionally up to a log position).

    Keyed tables keep only the columns the revenue queries use unless
    ``all_columns`` is set; line items always keep their whole rows, which
    are their identity.  Tables whose log is not given are None.  With ``year``,
    line items of orders of other years are left out before the rules are
    applied.  ``more`` names further columns of keyed tables to keep.
    """
    sizes = row_counts(logs)
    if year is not None:
        logs = logs | {LINEITEM.name: lines_of_year(logs[LINEITEM.name], logs[ORDERS.name], year)}

    def lv(spec):
        if spec.name not in logs:
            return None
        cols = None if all_columns or not spec.keyed else QUERY_COLUMNS[spec.name] + [c for c in more if c in spec.column_names]
        return live_rows(logs[spec.name], spec, as_of, rows_per_chunk, n_rows=sizes[spec.name], columns=cols)
    return LiveTables(lv(REGION), lv(NATION), lv(SUPPLIER), lv(CUSTOMER), lv(ORDERS), lv(LINEITEM))


def load_live(spark: SparkSession, data_dir: str, as_of: int | None = None,
              rows_per_chunk: int | None = None, tables: tuple = (), year: int | None = None, more: tuple = ()) -> LiveTables:
    """The live tables of a folder; only those of ``tables`` (log specs), if given, are read."""
    logs = {t.name: read_log(spark, data_dir, t.name) for t in tables} if tables else read_logs(spark, data_dir)
    return live_tables(logs, as_of, rows_per_chunk, year=year, more=more)
