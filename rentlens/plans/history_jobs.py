"""Jobs that follow ads, rents and page layouts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.functions.html import spread_for_parsing
from rentlens.operators import ad_history, cards, catalogue, extraction, peers, rent_index as index
from rentlens.plans import inputs
from rentlens.sources import tables


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged rent of every ad on the archived search pages."""
    return ad_history.price_history(cards.explode_cards(tables.search_pages(spark, data_dir)))


def ad_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of every ad, and when it was taken down."""
    return ad_history.ad_lifecycle(cards.explode_cards(tables.search_pages(spark, data_dir)),
                                   inputs.parsed_ads(spark, data_dir))


def rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of rent per square metre for an unchanging mix of districts and conditions."""
    return index.rent_index(index.offers_of(inputs.pairs(spark, data_dir, ("condition", "date"))))


def ad_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record of every ad in both page archives."""
    return catalogue.ad_catalogue(cards.explode_cards(tables.search_pages(spark, data_dir)),
                                  inputs.parsed_ads(spark, data_dir), tables.districts(spark, data_dir))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fetched pages that yield each field, by archive and fetch day."""
    search = cards.parse_search_pages(spread_for_parsing(tables.search_pages(spark, data_dir)))
    return extraction.extraction_health(search, inputs.parsed_ads(spark, data_dir))


def rent_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent per square metre of every offer against the median of comparable flats."""
    return peers.rent_vs_peers(inputs.pairs(spark, data_dir, ("condition", "number_rooms")))
