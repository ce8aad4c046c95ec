"""Data-quality and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import quality, reports
from rentlens.plans import inputs
from rentlens.sources import tables


def details_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district profile of the details table."""
    return quality.details_quality_report(tables.card_details(spark, data_dir))


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district profile of the raw listings."""
    return quality.listing_quality_report(tables.raw_listings(spark, data_dir))


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts and conversions per stored currency token."""
    return quality.price_text_audit(tables.raw_listings(spark, data_dir))


def suspect_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details rows whose area reads implausibly small or has digit groups."""
    return quality.suspect_areas(tables.card_details(spark, data_dir))


def cross_district_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed in more than one district."""
    return quality.cross_district_ads(inputs.cleaned(spark, data_dir))


def case_colliding_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ids that differ only in letter case."""
    return quality.case_colliding_ids(tables.raw_listings(spark, data_dir),
                                      tables.card_details(spark, data_dir))


def condition_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of details rows per condition within each district."""
    return reports.condition_share_by_district(tables.card_details(spark, data_dir))


def daily_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads newly posted per district and day."""
    return quality.daily_new_listings(inputs.cleaned(spark, data_dir))
