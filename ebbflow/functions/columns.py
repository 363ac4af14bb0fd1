"""Scalar column expressions: weights, revenue, money text, date ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def weight(op: str | Column = "op") -> Column:
    """Change weight: +1 for an insert, -1 for a delete, 0 for anything else."""
    op = F.col(op) if isinstance(op, str) else op
    return F.when(op == "+", F.lit(1)).when(op == "-", F.lit(-1)).otherwise(F.lit(0))


def line_revenue(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """Discounted price, extended price times one minus discount, exact.

    Tax plays no part.  On decimal(15,2) and decimal(4,2) inputs the result is
    decimal(21,4); it is null when either input is null.
    """
    return (F.col(price) * (F.lit(1) - F.col(discount))).cast("decimal(21,4)")


def round_money(c: Column) -> Column:
    """Round half-up to two places, as decimal(38,2)."""
    return F.round(c, 2).cast(MONEY)


def money_text(c: Column) -> Column:
    """A rounded amount as text with exactly two decimals, no grouping and no
    exponent; null stays null."""
    return F.round(c, 2).cast(MONEY).cast("string")


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """The half-open range [year-01-01, (year+1)-01-01)."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(date_col: str, year: int) -> Column:
    """Dates of one calendar year; null never.  Written as a range so that the
    predicate reaches the Parquet scan."""
    lo, hi = year_range(year)
    c = F.col(date_col)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def normalized_segment(c: str = "c_mktsegment") -> Column:
    """Market segment with outer spaces removed and upper-cased; null stays null."""
    return F.upper(F.trim(F.col(c)))
