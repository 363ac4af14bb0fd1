"""Drop lines that an earlier document already holds.

Lines travel as hashes, never as text: ranges of hashes form partitions, each
sorted by hash, document and position, so the first document of a line passes
first. What comes back per document is a bitmap of the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.staging import documents

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\f\r"
#: A line's documents are first compared within so many slices, then across them.
SLICE_BITS = 6
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(WHITE_SPACE))


def _ranged(rows: DataFrame, point: Column) -> DataFrame:
    """Partition by equal ranges of a 64-bit hash; no sampling is needed, as hashes are uniform."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    upper_half = F.shiftrightunsigned(point, 33)
    return (rows.withColumn("range", F.shiftright(upper_half * parts, 31).cast("int"))
            .repartitionById(parts, F.col("range")))


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps of repeated lines in ``docs`` (doc_id, text).

    A line of at least ``min_chars`` characters (without white space at its
    ends) stays only in the document with the smallest doc_id that holds it;
    there, all its copies stay. Returns doc_id, text_key (a hash of the text)
    and drop: 64 lines to a long, lowest bit first, as many longs as the last
    dropped line needs. Documents that lose nothing have no row. Rows that
    share a doc_id count as one document; a null doc_id is the smallest.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
            .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_chars)
            .select("doc_id", "text_key", "at", F.xxhash64("line").alias("hash"), F.crc32(F.col("line").cast("binary")).alias("check")))

    # A very common line is spread over slices of its documents first. Only the
    # first document of each slice goes on, so the second pass sees few rows a line.
    document = F.xxhash64("doc_id")
    sliced = rows.withColumn("point", F.col("hash").bitwiseXOR(F.shiftleft(document, WORD_BITS - SLICE_BITS)))
    first = F.first("doc_id").over(Window.partitionBy("range", "point", "hash", "check").orderBy("doc_id", "at"))
    later = _ranged(sliced, F.col("point")).withColumn("later", ~F.col("doc_id").eqNullSafe(first))
    settled = F.when(F.col("later"), document).otherwise(F.col("hash"))
    leaders = later.drop("range").withColumn("point", settled)
    first = F.first("doc_id").over(Window.partitionBy("range", "point", "later", "hash", "check").orderBy("doc_id", "at"))
    repeated = (_ranged(leaders, F.col("point")).withColumn("repeated", F.col("later") | ~F.col("doc_id").eqNullSafe(first))
                .where("repeated").select("doc_id", "text_key", "at"))

    words = (repeated.groupBy("doc_id", "text_key", F.expr(f"at div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, at % {WORD_BITS})")).alias("bits")))
    maps = words.groupBy("doc_id", "text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
    return maps.select("doc_id", "text_key", F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("words"))),
        lambda i: F.coalesce(F.try_element_at("words", i), F.lit(0).cast("long"))).alias("drop"))


def without_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines marked in ``bitmaps`` taken out of text.

    All columns stay, and lines_before, lines_dropped are added (in place of
    columns of these names). A null text that loses nothing stays null.
    """
    marks = bitmaps.select(F.struct("doc_id", "text_key").alias("_marked"), F.col("drop").alias("_drop"))
    text = F.coalesce("text", F.lit(""))
    joined = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("_marked.doc_id")) & (F.xxhash64(text) == F.col("_marked.text_key")), "left")
    lines = F.split(text, "\n")
    stays = F.filter(lines, lambda _, i: F.coalesce(
        F.getbit(F.get("_drop", F.shiftright(i, 6)), F.pmod(i, F.lit(WORD_BITS))), F.lit(0)) == 0)
    dropped = F.aggregate("_drop", F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return (joined.withColumns({
        "lines_before": F.size(lines).cast("long"), "lines_dropped": F.coalesce(dropped, F.lit(0)).cast("long"),
        "text": F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))})
        .drop("_marked", "_drop"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what stays, for every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return without_lines(docs, dropped_lines(docs)).select(
        "doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
