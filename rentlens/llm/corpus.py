"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.session import prepare

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet``, with the session set up for this package's jobs."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
