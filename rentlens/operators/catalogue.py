"""What the page archives say about an ad today: a catalogue, and a refresh of stored details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions import prices
from rentlens.functions.text import nullif_empty
from rentlens.operators.captures import OUTCOME_OK
from rentlens.operators.dims import district_names
from rentlens.schemas import DETAIL_COLUMNS


def _latest(value: Column, order: Column, known: Column | None = None) -> Column:
    """``value`` of the latest row where it (or ``known``) is present."""
    return F.max_by(value, F.when((value if known is None else known).isNotNull(), order))


def ad_catalogue(cards: DataFrame, captures: DataFrame, districts: DataFrame) -> DataFrame:
    """One row per ad on a known district's search pages, each value from its latest sighting.

    ``cards`` are exploded search pages, ``captures`` parsed ad pages.  An empty text is no
    value, and an amount keeps the currency shown with it.  Ads without a price or an ad page
    have NULLs there.
    """
    seen = F.struct("fetched_at", "capture_id", "card_no")
    price = F.col("price")
    shown = (cards.filter(F.col("card_id").isNotNull()).join(district_names(districts), "district_id")
             .withColumn("price", prices.price_fields(F.col("price_text")))
             .groupBy("card_id").agg(
                 F.max_by("district", seen).alias("district"),
                 _latest(nullif_empty(F.col("title")), seen).alias("title"),
                 _latest(price, seen, price["price_value"]).alias("price")))
    read = F.struct("fetched_at", "capture_id")
    pages = (captures.filter(F.col("parsed") & F.col("card_id").isNotNull())
             .withColumn("area", prices.area_value(F.col("area")))
             .groupBy("card_id").agg(
                 *[_latest(F.col(c), read).alias(c) for c in ("area", "number_rooms", "furniture")],
                 _latest(nullif_empty(F.col("condition")), read).alias("condition")))
    return (shown.join(pages, "card_id", "left")
            .select("card_id", "district", "title", "price.price_value", "price.price_currency",
                    prices.price_uzs(price["price_value"], price["price_currency"]).alias("price_uzs"),
                    "area", "number_rooms", "furniture", "condition")
            .withColumn("price_per_sq_meter", prices.price_per_sq_meter(F.col("price_uzs"), F.col("area"))))


def refresh_details(details: DataFrame, captures: DataFrame) -> DataFrame:
    """All details rows with the values of their ad's latest usable page, and whether they ``changed``.

    Where that page lacks a value, the stored one stays; so do rows without an id or such a page.
    """
    fields = ("area", "number_rooms", "furniture", "condition", "date")
    fresh = F.struct(*[(nullif_empty(F.col(c)) if c in ("area", "condition") else F.col(c)).alias(c) for c in fields])
    latest = (captures.filter((F.col("outcome") == OUTCOME_OK) & F.col("has_parameters") & F.col("card_id").isNotNull())
              .groupBy("card_id").agg(F.max_by(fresh, F.struct("fetched_at", "capture_id")).alias("new")))
    new = {c: F.coalesce(F.col("new")[c], F.col(c)) for c in fields}
    same = F.lit(True)
    for c in fields:
        same = same & new[c].eqNullSafe(F.col(c))
    return details.join(latest, "card_id", "left").select(
        *[new[c].alias(c) if c in fields else F.col(c) for c in DETAIL_COLUMNS], (~same).alias("changed"))
