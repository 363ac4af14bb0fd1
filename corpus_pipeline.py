"""Clean the document table into training text, stage by stage.

Every stage takes the session, the documents that the stage before it kept,
and the folder with the other tables. All but the last return the columns of
the document table.

A null text counts as empty, and a document without text fails the quality
rules. Rows that share a doc_id are kept or dropped together when documents are
dropped. Empty tables give an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.decontamination import contamination
from ebbflow.llm.lines import WHITE_SPACE, dropped_lines, without_lines
from ebbflow.llm.near_duplicates import near_duplicates
from ebbflow.llm.pieces import segmented
from ebbflow.llm.quality import judged
from ebbflow.llm.staging import documents, staged


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not among those ``rejected``."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their host."""
    return _without(docs, judged(docs).where("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which only white space is left."""
    left = without_lines(docs, dropped_lines(docs))
    return (left.where((F.col("lines_dropped") == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("n_hit > 0"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left as SentencePiece ids."""
    return segmented(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; each starts from stored results of the last."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
