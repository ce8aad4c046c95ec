"""Per-district CSV files: the exchange format of earlier crawler runs.

Files are UTF-8, may start with a byte-order mark, carry a header and quote
fields that hold commas, quotes or line breaks.  The district is the file
name: ``<district>.csv`` for raw listings, ``<district>_cleaned.csv`` for
cleaned listings and ``<district>_cards_details.csv`` for details.  Schemas
are fixed; nothing is inferred, so ids such as '483e3' stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas

RAW_SUFFIX = ".csv"
CLEANED_SUFFIX = "_cleaned.csv"
DETAILS_SUFFIX = "_cards_details.csv"

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def _read(spark: SparkSession, folder: str, glob: str, schema) -> DataFrame:
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("pathGlobFilter", glob).csv(folder.rstrip("/")))


def _district_from_name(suffix: str) -> F.Column:
    pattern = "^(.*)" + suffix.replace(".", "\\.") + "$"
    return F.regexp_extract(F.col("_metadata.file_name"), pattern, 1)


def read_raw_listings_csv(spark: SparkSession, folder: str, district: str | None = None) -> DataFrame:
    """Raw listing files of a folder (every ``*.csv`` except ``*_cleaned.csv``)."""
    glob = f"{district}{RAW_SUFFIX}" if district else "*" + RAW_SUFFIX
    df = _read(spark, folder, glob, schemas.LISTING_FIELDS)
    df = df.withColumn("district", _district_from_name(RAW_SUFFIX)).withColumn(
        "_file", F.col("_metadata.file_name"))
    return (df.filter(~F.col("_file").endswith(CLEANED_SUFFIX)
                      & ~F.col("_file").endswith(DETAILS_SUFFIX))
            .select(*schemas.LISTING_COLUMNS))


def read_cleaned_listings_csv(spark: SparkSession, folder: str,
                              district: str | None = None) -> DataFrame:
    """Cleaned listing files of a folder (``*_cleaned.csv``)."""
    glob = f"{district}{CLEANED_SUFFIX}" if district else "*" + CLEANED_SUFFIX
    df = _read(spark, folder, glob, schemas.LISTING_FIELDS)
    return df.withColumn("district", _district_from_name(CLEANED_SUFFIX)).select(
        *schemas.LISTING_COLUMNS)


def read_details_csv(spark: SparkSession, folder: str, district: str | None = None) -> DataFrame:
    """Details files of a folder (``*_cards_details.csv``)."""
    glob = f"{district}{DETAILS_SUFFIX}" if district else "*" + DETAILS_SUFFIX
    df = _read(spark, folder, glob, schemas.DETAIL_FIELDS)
    return df.withColumn("district", _district_from_name(DETAILS_SUFFIX)).select(
        *schemas.DETAIL_COLUMNS)


def rows_by_file_kind(spark: SparkSession, folder: str, district: str | None = None) -> DataFrame:
    """Records read per (kind, district) from a folder of raw and cleaned listing files."""
    raw = read_raw_listings_csv(spark, folder, district).select(
        F.lit("raw").alias("kind"), "district")
    cleaned = read_cleaned_listings_csv(spark, folder, district).select(
        F.lit("cleaned").alias("kind"), "district")
    return raw.unionByName(cleaned).groupBy("kind", "district").agg(
        F.count(F.lit(1)).alias("rows"))
