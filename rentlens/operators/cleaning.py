"""Cleaning raw listings: drop priceless rows of ads that have other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import nullif_empty
from rentlens.schemas import LISTING_COLUMNS

_KEY = ["district", "card_id"]


def blank_prices_to_null(listings: DataFrame) -> DataFrame:
    """An empty price text counts as missing."""
    return listings.withColumn("price_raw", nullif_empty(F.col("price_raw")))


def priceless() -> F.Column:
    return F.col("price_raw").isNull() & F.col("price_value").isNull()


def key_counts(listings: DataFrame) -> DataFrame:
    """Per (district, card_id): rows, priceless rows, and the row itself when alone.

    NULL ids form one group per district, as equal keys do in a grouping.  The
    aggregation combines map-side, so a promoted ad with a tenth of all rows
    reaches the shuffle as one partial row per task instead of millions.
    """
    row = F.struct(*[F.col(c) for c in LISTING_COLUMNS])
    return listings.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(priceless()).alias("n_priceless"),
        F.any_value(F.when(priceless(), row), ignoreNulls=True).alias("row"),
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    """Remove each priceless row whose (district, card_id) occurs more than once.

    Priced rows always stay, repeats included; a lone priceless row stays; a
    group of priceless rows only disappears whole.  Priced rows pass through
    without any shuffle.  Keys are counted on their two columns alone, and only
    priceless rows are then looked up among the keys that occur once.
    """
    listings = blank_prices_to_null(raw).select(*LISTING_COLUMNS)
    lone = (listings.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"), F.count_if(priceless()).alias("n_priceless"))
            .filter((F.col("n") == 1) & (F.col("n_priceless") == 1)).select(*(F.col(c).alias(f"lone_{c}") for c in _KEY)))
    same = F.col("district").eqNullSafe(F.col("lone_district")) & F.col("card_id").eqNullSafe(F.col("lone_card_id"))
    return listings.filter(~priceless()).unionByName(listings.filter(priceless()).join(lone, same, "left_semi"))


def cleaning_stats(raw: DataFrame) -> DataFrame:
    """Rows in, removed and out per district, plus a total row with the district count."""
    listings = blank_prices_to_null(raw).select(*LISTING_COLUMNS)
    per_key = listings.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(priceless()).alias("n_priceless"))
    removed = F.when(F.col("n") > 1, F.col("n_priceless")).otherwise(0)
    per_district = per_key.groupBy("district").agg(
        F.sum("n").alias("rows_in"), F.sum(removed).alias("rows_removed"))
    rolled = per_district.rollup("district").agg(
        F.sum("rows_in").alias("rows_in"), F.sum("rows_removed").alias("rows_removed"),
        F.count("district").alias("n_districts"), F.grouping_id().alias("g"))
    return rolled.select(
        "district",
        F.col("rows_in").cast("bigint"),
        F.col("rows_removed").cast("bigint"),
        (F.col("rows_in") - F.col("rows_removed")).cast("bigint").alias("rows_out"),
        F.when(F.col("g") == 1, F.col("n_districts")).cast("int").alias("districts"),
    )
