"""The text change feed: one change per line, ``op|tag|col|col|...``.

Fields are separated by ``|`` with no quoting.  One empty last field after a
trailing ``|`` is dropped; extra fields are ignored.  Each line is checked in
a fixed order and the first failing check names its reason:

1. fewer than 2 fields: ``short_row`` (tag null);
2. tag not exactly one of the six tables: dropped silently;
3. op not ``+`` or ``-``: ``bad_op``;
4. fewer columns than the tag's layout: ``short_row``;
5. a numeric field that is not a plain decimal (optional ``-``, digits, at
   most two decimals, no spaces) or out of its type's range: ``bad_number``;
6. a line-item date that is not a real ``yyyy-MM-dd`` date: ``bad_date``.

Order dates never reject a line; they are repaired instead (blank becomes
1990-01-01, anything not a real ``yyyy-MM-dd`` date becomes 1971-01-01).

Parsing is a narrow, per-row projection in the JVM; no shuffle is needed
until the typed tables are used.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .logs import BY_TAG, LogSpec

TAGS = list(BY_TAG)
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BLANK_DATE = dt.date(1990, 1, 1)   # order date written blank
BAD_DATE = dt.date(1971, 1, 1)     # order date that is not a real yyyy-MM-dd date

_INT_RANGE = {"int": (-(2 ** 31), 2 ** 31 - 1), "bigint": (-(2 ** 63), 2 ** 63 - 1)}
_DEC_LIMIT = {"decimal(15,2)": 10 ** 13, "decimal(4,2)": 10 ** 2}
_NUMERIC = set(_INT_RANGE) | set(_DEC_LIMIT)


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _number_ok(raw: Column, typ: str) -> Column:
    v = raw.try_cast("decimal(38,2)")
    plain = raw.rlike(PLAIN_DECIMAL) & v.isNotNull()
    if typ in _INT_RANGE:
        lo, hi = _INT_RANGE[typ]
        return plain & (v == F.floor(v)) & (v >= F.lit(lo)) & (v <= F.lit(hi))
    limit = _DEC_LIMIT[typ]
    return plain & (F.abs(v) < F.lit(limit))


def _date_ok(raw: Column) -> Column:
    return raw.rlike(ISO_DATE) & F.try_to_date(raw, "yyyy-MM-dd").isNotNull()


def repaired_date(raw: Column) -> Column:
    """Order-date repair: blank or spaces give 1990-01-01; a real yyyy-MM-dd
    date is kept; anything else gives 1971-01-01."""
    blank = raw.isNull() | (F.trim(raw) == "")
    good = F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    return (F.when(blank, F.lit(BLANK_DATE))
            .otherwise(F.coalesce(good, F.lit(BAD_DATE))))


def _checked_fields(spec: LogSpec) -> list[tuple[int, str]]:
    """(field position, type) of the fields of one tag that are checked."""
    out = []
    for i, (name, typ) in enumerate(spec.columns, start=2):
        if typ in _NUMERIC or (typ == "date" and spec.tag == "lineitem"):
            out.append((i, typ))
    return out


def _flag(i: int, typ: str) -> str:
    return f"_ok{i}_{typ.replace('(', '').replace(')', '').replace(',', '_')}"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Split and check every line: line_id, line, tag, op, status and the
    field array ``_f``.  ``status`` is ``ok``, ``dropped`` or a reject reason.

    Each distinct (position, type) check is evaluated once per line into its
    own flag column; the status is then a small CASE over tag and flags, which
    keeps the generated code compact.  The field array comes out of a one-row
    generator, so filters on the status that the optimizer pushes down stop
    at ``_f`` instead of re-splitting the line for every reference.
    """
    line = F.col("line")
    body = F.when(line.endswith("|"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    df = feed.select("line_id", "line", F.explode(F.array(F.split(body, r"\|", -1))).alias("_f"))
    n = F.size("_f")
    df = df.select("*", n.alias("_n"), F.when(n >= 2, _field(1)).alias("tag"), _field(0).alias("op"))
    checks = sorted({c for spec in BY_TAG.values() for c in _checked_fields(spec)})
    flags = [(_date_ok(_field(i)) if typ == "date" else _number_ok(_field(i), typ)).alias(_flag(i, typ))
             for i, typ in checks]
    df = df.select("*", *flags)
    tag = F.col("tag")
    width, nums_ok, dates_ok = F, F, F
    for spec in BY_TAG.values():
        fields = _checked_fields(spec)
        nums = [F.col(_flag(i, t)) for i, t in fields if t != "date"]
        dates = [F.col(_flag(i, t)) for i, t in fields if t == "date"]
        width = width.when(tag == spec.tag, F.lit(len(spec.columns)))
        nums_ok = nums_ok.when(tag == spec.tag, reduce(lambda a, b: a & b, nums) if nums else F.lit(True))
        dates_ok = dates_ok.when(tag == spec.tag, reduce(lambda a, b: a & b, dates) if dates else F.lit(True))
    status = (F.when(F.col("_n") < 2, F.lit("short_row"))
              .when(~tag.isin(*TAGS), F.lit("dropped"))
              .when(~F.col("op").isin("+", "-"), F.lit("bad_op"))
              .when(F.col("_n") - 2 < width, F.lit("short_row"))
              .when(~nums_ok, F.lit("bad_number"))
              .when(~dates_ok, F.lit("bad_date"))
              .otherwise(F.lit("ok")))
    return df.select("line_id", "line", "tag", "op", status.alias("status"), "_f")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines: line_id, tag, reason, line."""
    return (parsed.where(~F.col("status").isin("ok", "dropped"))
            .select("line_id", "tag", F.col("status").alias("reason"), "line"))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected lines counted per (tag, reason)."""
    return quarantine(parsed).groupBy("tag", "reason").agg(F.count(F.lit(1)).cast("long").alias("lines"))


def typed(parsed: DataFrame, tag: str) -> DataFrame:
    """Accepted lines of one tag as a typed change table: line_id, w, columns."""
    spec = BY_TAG[tag]
    df = parsed.where((F.col("tag") == tag) & (F.col("status") == "ok"))
    cols = []
    for i, (name, typ) in enumerate(spec.columns, start=2):
        raw = _field(i)
        if typ in _NUMERIC:
            c = raw.try_cast("decimal(38,2)").cast(typ)
        elif typ == "date":
            c = repaired_date(raw) if name == "o_orderdate" else F.try_to_date(raw, "yyyy-MM-dd")
        else:
            c = raw
        cols.append(c.alias(name))
    w = F.when(F.col("op") == "+", F.lit(1)).otherwise(F.lit(-1))
    return df.select("line_id", w.alias("w"), *cols)


def order_date_repair(parsed: DataFrame) -> DataFrame:
    """Accepted orders lines with the raw order date and its repaired value."""
    df = parsed.where((F.col("tag") == "orders") & (F.col("status") == "ok"))
    raw = _field(6)
    return df.select("line_id", raw.alias("raw"), repaired_date(raw).alias("o_orderdate"))


def as_change_log(typed_df: DataFrame, tag: str) -> DataFrame:
    """A typed feed table in change-log shape, with the line id as log position."""
    spec = BY_TAG[tag]
    op = F.when(F.col("w") == 1, F.lit("+")).otherwise(F.lit("-"))
    return typed_df.select(F.col("line_id").alias("seq"), F.lit(None).cast("timestamp").alias("changed_at"),
                           op.alias("op"), *spec.column_names)


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """Per tag among the six (and a null tag for lines under 2 fields):
    inserts and deletes accepted, lines rejected."""
    df = parsed.where(F.col("tag").isNull() | F.col("tag").isin(*TAGS))
    ok = F.col("status") == "ok"
    return df.groupBy(F.col("tag").alias("table_name")).agg(
        F.count(F.when(ok & (F.col("op") == "+"), 1)).cast("long").alias("inserts"),
        F.count(F.when(ok & (F.col("op") == "-"), 1)).cast("long").alias("deletes"),
        F.count(F.when(~ok, 1)).cast("long").alias("rejected"))


def strict(parsed: DataFrame) -> DataFrame:
    """Fail the run on the first rejected line instead of quarantining it."""
    bad = ~F.col("status").isin("ok", "dropped")
    msg = F.concat(F.lit("rejected feed line "), F.col("line_id").cast("string"), F.lit(": "), F.col("status"))
    return parsed.withColumn("status", F.when(bad, F.raise_error(msg)).otherwise(F.col("status")))
