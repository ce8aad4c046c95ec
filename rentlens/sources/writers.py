"""Partitioned table writers that replace only the districts being written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _options(fmt: str) -> dict[str, str]:
    """CSV files start with a header and double the quotes inside fields, as the CSV readers expect."""
    return {"header": "true", "escape": '"'} if fmt == "csv" else {}


def write_by_district(df: DataFrame, path: str, clear: list[str] | None = None,
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``district``, replacing only the districts written.

    Dynamic partition overwrite leaves every other district's folder as it was.
    ``clear`` names districts this write is responsible for that have no rows:
    their partitions are replaced by empty ones, so their stale rows from an
    earlier run disappear.
    """
    if clear:
        spark = df.sparkSession
        empty = spark.createDataFrame([], df.drop("district").schema)
        for name in sorted(set(clear)):
            empty.write.mode("overwrite").format(fmt).options(**_options(fmt)).save(f"{path}/district={name}")
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("district").format(fmt).options(**_options(fmt)).save(path))


def append_by_district(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a district-partitioned table; existing files are never rewritten."""
    df.write.mode("append").partitionBy("district").format(fmt).options(**_options(fmt)).save(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, also if it has no rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, output: str, name: str) -> DataFrame:
    """Store a run's report beside its output, as ``<output>_reports/<name>/<run>``, and read it back."""
    return write_table(df, f"{output}_reports/{name}/{uuid.uuid4().hex}")


def read_partitioned(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a district-partitioned table back with its declared column order."""
    df = spark.read.schema(schema).format(fmt).options(**_options(fmt)).load(path)
    return df.select(*[F.col(f.name) for f in schema.fields])
