"""Catalog of the six TPC-H change logs and their readers.

Every change log carries ``seq`` (the log position, comparable across logs),
``changed_at`` (commit time at the source) and ``op`` (``+`` insert, ``-``
delete), then the table's own columns.  Five tables are keyed by their first
column; line items have no key and are a bag of whole rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class LogSpec:
    name: str          # table name of the change log
    tag: str           # table tag in the text change feed
    columns: tuple     # (column, Spark SQL type) in feed order
    keyed: bool = True  # keyed by the first column, else a bag of whole rows
    spread: str = ""    # for a bag: a column of its rows that few rows share

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        """The table's own columns as a Spark schema string."""
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def key(self) -> str | None:
        return self.columns[0][0] if self.keyed else None

    @property
    def identity(self) -> list[str]:
        """Columns that identify a row: the key, or every column for a bag."""
        return [self.key] if self.keyed else self.column_names

    @property
    def dealt_by(self) -> str:
        """The column by which changes are dealt over tasks; all changes of a row share its value."""
        return self.key or self.spread

    def schema(self) -> T.StructType:
        fields = [T.StructField("seq", T.LongType()),
                  T.StructField("changed_at", T.TimestampType()),
                  T.StructField("op", T.StringType())]
        fields += [T.StructField(c, _parse(t))
                   for c, t in self.columns]
        return T.StructType(fields)


def _parse(ddl: str) -> T.DataType:
    return {
        "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
        "date": T.DateType(), "decimal(15,2)": T.DecimalType(15, 2),
        "decimal(4,2)": T.DecimalType(4, 2),
    }[ddl]


# Table layouts: column names and types in the order the text feed writes them.
REGION = LogSpec("region_changes", "region", (
    ("r_regionkey", "int"), ("r_name", "string"), ("r_comment", "string")))
NATION = LogSpec("nation_changes", "nation", (
    ("n_nationkey", "int"), ("n_name", "string"), ("n_regionkey", "int"),
    ("n_comment", "string")))
SUPPLIER = LogSpec("supplier_changes", "supplier", (
    ("s_suppkey", "bigint"), ("s_name", "string"), ("s_address", "string"),
    ("s_nationkey", "int"), ("s_phone", "string"), ("s_acctbal", "decimal(15,2)"),
    ("s_comment", "string")))
CUSTOMER = LogSpec("customer_changes", "customer", (
    ("c_custkey", "bigint"), ("c_name", "string"), ("c_address", "string"),
    ("c_nationkey", "int"), ("c_phone", "string"), ("c_acctbal", "decimal(15,2)"),
    ("c_mktsegment", "string"), ("c_comment", "string")))
ORDERS = LogSpec("order_changes", "orders", (
    ("o_orderkey", "bigint"), ("o_custkey", "bigint"), ("o_orderstatus", "string"),
    ("o_totalprice", "decimal(15,2)"), ("o_orderdate", "date"),
    ("o_orderpriority", "string"), ("o_clerk", "string"), ("o_shippriority", "string"),
    ("o_comment", "string")))
LINEITEM = LogSpec("lineitem_changes", "lineitem", (
    ("l_orderkey", "bigint"), ("l_partkey", "bigint"), ("l_suppkey", "bigint"),
    ("l_linenumber", "int"), ("l_quantity", "decimal(15,2)"),
    ("l_extendedprice", "decimal(15,2)"), ("l_discount", "decimal(4,2)"),
    ("l_tax", "decimal(4,2)"), ("l_returnflag", "string"), ("l_linestatus", "string"),
    ("l_shipdate", "date"), ("l_commitdate", "date"), ("l_receiptdate", "date"),
    ("l_shipinstruct", "string"), ("l_shipmode", "string"), ("l_comment", "string")),
    keyed=False, spread="l_orderkey")

SPECS: dict[str, LogSpec] = {s.name: s for s in (REGION, NATION, SUPPLIER, CUSTOMER, ORDERS, LINEITEM)}
BY_TAG: dict[str, LogSpec] = {s.tag: s for s in SPECS.values()}
LOG_NAMES = list(SPECS)


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one change log ``<data_dir>/<name>.parquet`` with its declared
    schema, so no file footer has to be inspected to plan the read."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema()).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All six change logs keyed by table name."""
    return {name: read_log(spark, data_dir, name) for name in LOG_NAMES}
