"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.session import job_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Later steps then start from files that outlive a lost executor, and what
    ``df`` took to compute is done once.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
