"""Admission rules that turn a change log into live rows.

Rules, per log, with copies of one log position counted once and changes
taken in ``seq`` order:

* Keyed tables: an insert is admitted when its key is not live, a delete when
  it is; an admitted insert makes the key live, an admitted delete removes the
  live row.  Ignored changes leave the state alone, so the state after any
  change is simply "live if it was an insert", and a change is admitted
  exactly when its op differs from the previous change of the key.
* Bags (line items, identified by the whole row): every insert is admitted; a
  delete is admitted while admitted inserts of the row outnumber admitted
  deletes.  With P the running sum of weights, a delete at position i is
  admitted exactly when P_i >= min(0, min_{j<i} P_j), and the live copies at
  the end are P_last - min(0, min P).

Both are computed as window scans (see ``scan``) after one shuffle of the log: by
key, and for line items by order.  A log with a hot key is scanned in chunks, so
that key is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import weight
from ..sources.logs import SPECS, LogSpec
from .scan import CHUNK, chunk_bounds, deal, with_chunk

UNBOUNDED = Window.unboundedPreceding


def dedupe_copies(log: DataFrame) -> DataFrame:
    """One row per ``seq`` with ``copies``, the number of rows that carried it.

    Rows with equal ``seq`` are exact copies from a replayed stretch of the
    log, so grouping on every column groups exactly the copies.  That keeps
    the aggregate a hash aggregate with only a counter in its buffer, and it
    combines copies map-side before the shuffle, so even a heavily replayed
    position costs one row per map task.
    """
    return log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))


def _spec(spec: LogSpec | str) -> LogSpec:
    return SPECS[spec] if isinstance(spec, str) else spec


def chunked_changes(log: DataFrame, as_of: int | None = None, rows_per_chunk: int | None = None,
                    n_rows: int | None = None, dealt_by: str | None = None) -> tuple[DataFrame, bool]:
    """Distinct changes (optionally up to ``as_of``) with their seq chunk, and
    whether the log spans more than one chunk.

    With ``dealt_by``, copies and all changes with the same value of that column
    meet in one shuffle, unless one value has more rows than a chunk."""
    if as_of is not None:
        log = log.where(F.col("seq") <= F.lit(as_of))
    n_rows = log.count() if n_rows is None else n_rows
    bounds = chunk_bounds(log, rows_per_chunk, n_rows, dealt_by)
    if dealt_by and not bounds:
        log = deal(log, dealt_by, n_rows)
    return with_chunk(dedupe_copies(log), bounds), bool(bounds)


def _bag_input(log: DataFrame, identity: list[str], as_of, rows_per_chunk, base: DataFrame | None,
               base_seq: int | None, n_rows: int | None = None, dealt_by: str | None = None) -> tuple[DataFrame, bool]:
    """Weighted bag changes; a base snapshot enters as one row per distinct
    row, weighted by its copies, at position ``base_seq``."""
    log = log.select("seq", "op", *identity)
    if base is None:
        d, chunked = chunked_changes(log, as_of, rows_per_chunk, n_rows, dealt_by)
        return d.withColumn("_w", weight("op")), chunked
    if as_of is not None:
        log = log.where(F.col("seq") <= F.lit(as_of))
    log = log.where(F.col("seq") > F.lit(base_seq))
    bounds = chunk_bounds(log, rows_per_chunk, n_rows)
    b = base.select(F.lit(base_seq).cast("long").alias("seq"), F.lit("+").alias("op"), *identity,
                    F.col("copies").cast("int").alias("_w"))
    d = dedupe_copies(log).select("seq", "op", *identity, weight("op").alias("_w")).unionByName(b)
    return with_chunk(d, bounds), bool(bounds)


def _keyed_input(log: DataFrame, cols: list[str], as_of, base: DataFrame | None,
                 base_seq: int | None) -> DataFrame:
    log = log.select("seq", "op", *cols)
    if as_of is not None:
        log = log.where(F.col("seq") <= F.lit(as_of))
    if base is None:
        return log
    later = log.where(F.col("seq") > F.lit(base_seq))
    b = base.select("seq", F.lit("+").alias("op"), *cols)
    return later.unionByName(b)


def keyed_admission(log: DataFrame, key: str, as_of: int | None = None,
                    rows_per_chunk: int | None = None, n_rows: int | None = None) -> DataFrame:
    """One row per ``seq`` of a keyed log, with ``accepted`` (the change is
    applied) and ``live`` (this insert holds the key's live row at the end).

    A key's live row is the admitted insert that follows its last delete.
    """
    d, chunked = chunked_changes(log, as_of, rows_per_chunk, n_rows, key)
    st = F.when(F.col("op").isin("+", "-"), F.col("op"))
    part = [key, CHUNK]
    w = Window.partitionBy(*part).orderBy("seq")
    base = [c for c in d.columns]
    d = d.select(*base, st.alias("_st"))
    is_del_seq = F.when(F.col("_st") == "-", F.col("seq"))
    prev = F.last("_st", ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1))
    if not chunked:
        d = d.select(*base, "_st", prev.alias("_prev"),
                     F.max(is_del_seq).over(Window.partitionBy(*part)).alias("_kmd"))
    else:
        summary = d.groupBy(*part).agg(
            F.max_by("_st", F.when(F.col("_st").isNotNull(), F.col("seq"))).alias("_last"),
            F.max(is_del_seq).alias("_mdel"))
        wk = Window.partitionBy(key).orderBy(CHUNK)
        summary = summary.select(
            *part,
            F.last("_last", ignorenulls=True).over(wk.rowsBetween(UNBOUNDED, -1)).alias("_carry"),
            F.max("_mdel").over(Window.partitionBy(key)).alias("_kmd"))
        d = d.select(*base, "_st", prev.alias("_prev")).join(summary, part, "left")
        d = d.select(*base, "_st", F.coalesce("_prev", "_carry").alias("_prev"), "_kmd")
    prev_op = F.coalesce(F.col("_prev"), F.lit("-"))
    accepted = F.col("_st").isNotNull() & (F.col("_st") != prev_op)
    live = accepted & (F.col("_st") == "+") & (F.col("_kmd").isNull() | (F.col("seq") > F.col("_kmd")))
    return d.select(*[c for c in base if c != CHUNK], accepted.alias("accepted"), live.alias("live"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def bag_admission(log: DataFrame, identity: list[str], as_of: int | None = None, rows_per_chunk: int | None = None,
                  n_rows: int | None = None, dealt_by: str | None = None) -> DataFrame:
    """One row per ``seq`` of a bag log with ``accepted``: inserts always,
    deletes only while the row has a live copy to remove."""
    d, chunked = chunked_changes(log, as_of, rows_per_chunk, n_rows, dealt_by)
    return bag_decisions(d, identity, chunked).drop(CHUNK)


def bag_decisions(d: DataFrame, identity: list[str], chunked: bool) -> DataFrame:
    """Add ``accepted`` to distinct changes that carry the chunk column; rows
    with equal ``identity`` are copies of one another."""
    d = _prefix(d.withColumn("_w", weight("op")), identity)
    if not chunked:
        p, thr = F.col("_p"), F.least(F.lit(0), F.col("_mprev"))
    else:
        carry = _chunk_carry(d, identity).select(*identity, CHUNK, "_c", "_mc")
        d = d.join(carry, _null_safe_on(d, carry, identity + [CHUNK]), "left")
        d = d.drop(*[carry[c] for c in identity + [CHUNK]])
        p = F.col("_c") + F.col("_p")
        thr = F.least(F.lit(0), F.col("_mc"), F.col("_c") + F.col("_mprev"))
    accepted = (F.col("_w") == 1) | ((F.col("_w") == -1) & (p >= thr))
    return d.withColumn("accepted", accepted).drop("_w", "_p", "_mprev", "_c", "_mc")


def _prefix(d: DataFrame, identity: list[str]) -> DataFrame:
    """Running weight ``_p`` and the lowest earlier running weight ``_mprev``
    per (identity, chunk), in seq order."""
    w = Window.partitionBy(*identity, CHUNK).orderBy("seq")
    d = d.select("*", F.sum("_w").over(w.rowsBetween(UNBOUNDED, 0)).alias("_p"))
    return d.select("*", F.min("_p").over(w.rowsBetween(UNBOUNDED, -1)).alias("_mprev"))


def _chunk_carry(d: DataFrame, identity: list[str]) -> DataFrame:
    """Per (identity, chunk): ``_c``, the weight sum of earlier chunks, and
    ``_mc``, the lowest running sum reached in earlier chunks."""
    summary = d.groupBy(*identity, CHUNK).agg(F.sum("_w").alias("_t"), F.min("_p").alias("_m"))
    wk = Window.partitionBy(*identity).orderBy(CHUNK).rowsBetween(UNBOUNDED, -1)
    summary = summary.withColumn("_c", F.coalesce(F.sum("_t").over(wk), F.lit(0).cast("long")))
    return summary.withColumn("_mc", F.min(F.col("_c") + F.col("_m")).over(wk))


def bag_snapshot(log: DataFrame, identity: list[str], as_of: int | None = None,
                 rows_per_chunk: int | None = None, base: DataFrame | None = None,
                 base_seq: int | None = None, n_rows: int | None = None, dealt_by: str | None = None) -> DataFrame:
    """Distinct rows of a bag log with ``copies``, their live copies, at least 1.

    With ``base`` (a snapshot taken at ``base_seq``), only later changes are
    read and the base's copies are their starting counts."""
    d, chunked = _bag_input(log, identity, as_of, rows_per_chunk, base, base_seq, n_rows, dealt_by)
    d = _prefix(d, identity)
    if not chunked:
        agg = d.groupBy(*identity).agg(F.sum("_w").alias("_s"), F.min("_p").alias("_m"))
    else:
        carry = _chunk_carry(d, identity)
        agg = carry.groupBy(*identity).agg(F.sum("_t").alias("_s"),
                                           F.min(F.col("_c") + F.col("_m")).alias("_m"))
    copies = (F.col("_s") - F.least(F.lit(0), F.col("_m"))).cast("long")
    return agg.select(*identity, copies.alias("copies")).where(F.col("copies") > 0)


def admitted(log: DataFrame, spec: LogSpec | str, as_of: int | None = None,
             rows_per_chunk: int | None = None, n_rows: int | None = None) -> DataFrame:
    """Every distinct change of a log with its ``accepted`` flag."""
    spec = _spec(spec)
    if spec.keyed:
        return keyed_admission(log, spec.key, as_of, rows_per_chunk, n_rows)
    return bag_admission(log, spec.identity, as_of, rows_per_chunk, n_rows, spec.dealt_by)


def live_rows(log: DataFrame, spec: LogSpec | str, as_of: int | None = None,
              rows_per_chunk: int | None = None, base: DataFrame | None = None,
              base_seq: int | None = None, n_rows: int | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """Live rows of a log, optionally as of a log position.

    Keyed tables: one row per live key with ``seq`` of the insert that made it
    live and that insert's values.  Bags: one row per distinct live row with
    ``copies``.  With ``base``, the live rows at ``base_seq`` (as this function
    returns them) stand in for all changes up to that position.

    ``columns`` limits a keyed table to the columns a query needs (the key is
    always kept).  Copies are identical in every column, so deduplicating the
    projection is exact, and the Parquet scan reads only those columns.
    """
    spec = _spec(spec)
    if spec.keyed:
        cols = spec.column_names if columns is None else [spec.key] + [c for c in columns if c != spec.key]
        src = _keyed_input(log, cols, as_of, base, base_seq)
        d = keyed_admission(src, spec.key, None, rows_per_chunk, n_rows)
        return d.where("live").select("seq", *cols)
    return bag_snapshot(log, spec.identity, as_of, rows_per_chunk, base, base_seq, n_rows,
                        spec.dealt_by)
