"""Derived inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import captures, cleaning, pricing
from rentlens.sources import tables


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings of the raw listing table."""
    return cleaning.clean_listings(tables.raw_listings(spark, data_dir))


def parsed_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored ad-page capture, parsed once, with its outcome."""
    return captures.parse_ad_pages(tables.ad_pages(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str,
          detail_cols: tuple[str, ...] = ("condition", "number_rooms", "furniture")) -> DataFrame:
    """Weighted priced pairs of cleaned listings and details (valid ratios only)."""
    listings = pricing.priced_candidates(tables.raw_listings(spark, data_dir))
    return pricing.weighted_pairs(listings, tables.card_details(spark, data_dir),
                                  tables.districts(spark, data_dir), detail_cols=detail_cols)


def priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced rows, one per joined pair with a valid ratio."""
    listings = pricing.priced_candidates(tables.raw_listings(spark, data_dir))
    return pricing.priced_listings(listings, tables.card_details(spark, data_dir),
                                   tables.districts(spark, data_dir))
