"""Parquet tables of a data folder, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens import schemas
from rentlens.session import prepare


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so a job that needs two
    columns of a page archive never reads the HTML.
    """
    prepare(spark)
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def ad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_pages")


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_details")


def details_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "details_files")
