"""Compare a query's DataFrame with its reference SQL run by DuckDB over the
same Parquet tables.  Used by the tests; needs the ``duckdb`` package."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["region_changes", "nation_changes", "supplier_changes", "customer_changes",
          "order_changes", "lineitem_changes", "feed_lines"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(round(v, 6))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def diff(df: DataFrame, sql: str, data_dir: str) -> tuple[list, list]:
    """Rows only in Spark and rows only in DuckDB (both empty when equal)."""
    cols, drows = duckdb_rows(sql, data_dir)
    srows = [tuple(r) for r in df.select(*cols).collect()]
    s, d = normalized(srows), normalized(drows)
    from collections import Counter
    cs, cd = Counter(s), Counter(d)
    return list((cs - cd).elements()), list((cd - cs).elements())
