"""Details joined to cleaned listings: price in local money, area and price per square metre.

The join is many-to-many within a district: an id present k times among the
details and m times among the listings gives k*m rows, and every report
weighs them that way.  ``priced_listings`` returns those rows.  Reports use
``weighted_pairs`` instead: each side is first reduced to its distinct
(district, card_id, value) combinations with a count, so the join meets one
row per combination and a row's weight is the product of the counts.  That
keeps every report exact while a promoted ad with a tenth of all listing rows
becomes a handful of rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens import config
from rentlens.functions import prices
from rentlens.operators.dims import broadcast_if_small
from rentlens.operators.skew import HOT_KEY_ROWS, split_hot_join

_LISTING_SIDE = ["title", "url", "price_raw", "price_value", "price_currency",
                 "district_id", "district_name"]


def fill_condition(col: F.Column, label: str = config.NOT_SPECIFIED) -> F.Column:
    """A missing renovation condition gets the report label; other labels stay exact."""
    return F.coalesce(col, F.lit(label))


def _known(districts: DataFrame) -> DataFrame:
    # A semi join needs no de-duplicated right side.
    return broadcast_if_small(districts.select("district"))


def priced_candidates(raw: DataFrame) -> DataFrame:
    """Raw listing rows that can yield a price: those with an amount.

    Cleaning only ever drops rows without an amount, so these rows are exactly
    the cleaned rows a valid priced row can come from.  Reading them straight
    from the raw table keeps the cleaning aggregation out of every report and
    lets the amount filter reach the Parquet scan.
    """
    return (raw.filter(F.col("price_value").isNotNull())
            .withColumn("price_raw", F.when(F.col("price_raw") != "", F.col("price_raw"))))


def _on_key(left: DataFrame, right: DataFrame):
    """Equal district and null-safe equal card_id: NULL ids match each other."""
    return (left["district"] == right["district"]) & left["card_id"].eqNullSafe(right["card_id"])


def priced_listings(cleaned: DataFrame, details: DataFrame, districts: DataFrame,
                    keep_invalid: bool = False, local_currency: str = config.LOCAL_CURRENCY,
                    rate: float = config.EXCHANGE_RATE,
                    not_specified: str = config.NOT_SPECIFIED,
                    hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every (details row, cleaned row) pair of one district and id, priced.

    ``area`` is the first number of the area text, ``price_uzs`` the amount in
    local money and ``price_per_sq_meter`` their ratio.  Rows without a
    positive ratio are dropped unless ``keep_invalid``.  Ads with more than
    ``hot_key_rows`` listing rows are joined without shuffling their rows.
    """
    d = details.join(_known(districts), "district", "left_semi")
    listing = cleaned.select(F.col("district").alias("l_district"),
                             F.col("card_id").alias("l_card_id"), *_LISTING_SIDE)
    on = (F.col("l_district") == F.col("district")) & F.col("l_card_id").eqNullSafe(F.col("card_id"))
    joined = split_hot_join(listing, d, ["l_district", "l_card_id"], ["district", "card_id"],
                            on, "inner", null_safe=(1,), threshold=hot_key_rows)
    area = prices.area_value(F.col("area"))
    price = prices.price_uzs(F.col("price_value"), F.col("price_currency"), local_currency, rate)
    out = joined.select(
        "card_id", area.alias("area"), "number_rooms", "furniture",
        fill_condition(F.col("condition"), not_specified).alias("condition"),
        "date", *_LISTING_SIDE, "district", price.alias("price_uzs"),
    ).withColumn("price_per_sq_meter", prices.price_per_sq_meter(F.col("price_uzs"), F.col("area")))
    if keep_invalid:
        return out
    return out.filter(valid_ratio(F.col("price_per_sq_meter")))


def valid_ratio(ppm: F.Column) -> F.Column:
    """A usable price per square metre: present, a number, and positive."""
    return ppm.isNotNull() & ~F.isnan(ppm) & (ppm > 0)


def listing_weights(cleaned: DataFrame, keep_invalid: bool = False,
                    local_currency: str = config.LOCAL_CURRENCY,
                    rate: float = config.EXCHANGE_RATE) -> DataFrame:
    """Listing side of the weighted pairs: (district, card_id, price_uzs) with a count ``wl``."""
    side = cleaned.select(
        "district", "card_id",
        prices.price_uzs(F.col("price_value"), F.col("price_currency"),
                         local_currency, rate).alias("price_uzs"))
    if not keep_invalid:
        side = side.filter(F.col("price_uzs").isNotNull())
    return side.groupBy("district", "card_id", "price_uzs").agg(F.count(F.lit(1)).alias("wl"))


def weighted_pairs(cleaned: DataFrame | None, details: DataFrame, districts: DataFrame | None = None,
                   keep_invalid: bool = False, local_currency: str = config.LOCAL_CURRENCY,
                   rate: float = config.EXCHANGE_RATE,
                   not_specified: str = config.NOT_SPECIFIED,
                   reduce_details: bool = True,
                   detail_cols: tuple[str, ...] = ("condition", "number_rooms", "furniture"),
                   listing_side: DataFrame | None = None) -> DataFrame:
    """Priced pairs as distinct value combinations with a weight ``w``.

    Columns: district, card_id, condition, number_rooms, furniture, area,
    price_uzs, price_per_sq_meter, w.  Summing ``w`` over any grouping gives
    the number of priced rows ``priced_listings`` would return for it.
    With ``reduce_details`` off, each details row keeps its own row (weight
    from the listing side only), which a details stream needs: a streaming
    plan allows one aggregation.  ``detail_cols`` names the details
    attributes a report needs; leaving out the others lets more rows collapse.
    ``listing_side`` may pass a ready ``listing_weights`` table instead of
    ``cleaned``.
    """
    d = details
    if districts is not None:
        d = d.join(_known(districts), "district", "left_semi")
    attrs = {
        "condition": fill_condition(F.col("condition"), not_specified).alias("condition"),
        "number_rooms": F.col("number_rooms"),
        "furniture": F.col("furniture"),
        "date": F.col("date"),
        "posted_month": F.trunc(F.col("date"), "month").alias("posted_month"),
    }
    kept = [c for c in ("condition", "number_rooms", "furniture", "date", "posted_month")
            if c in detail_cols]
    detail_side = d.select("district", "card_id", *[attrs[c] for c in kept],
                           prices.area_value(F.col("area")).alias("area"))
    if not keep_invalid:
        detail_side = detail_side.filter(F.col("area") > 0)
    if reduce_details:
        detail_side = (detail_side.groupBy("district", "card_id", *kept, "area")
                       .agg(F.count(F.lit(1)).alias("wd")))
    else:
        detail_side = detail_side.withColumn("wd", F.lit(1).cast("long"))
    detail_side = detail_side.alias("d")
    if listing_side is None:
        listing_side = listing_weights(cleaned, keep_invalid, local_currency, rate)
    listing_side = listing_side.alias("l")
    joined = detail_side.join(listing_side, _on_key(detail_side, listing_side))
    out = joined.select(
        F.col("d.district").alias("district"), F.col("d.card_id").alias("card_id"),
        *[F.col("d." + c) for c in kept], "d.area", "l.price_uzs",
        prices.price_per_sq_meter(F.col("l.price_uzs"), F.col("d.area")).alias("price_per_sq_meter"),
        (F.col("wd") * F.col("wl")).alias("w"))
    if keep_invalid:
        return out
    return out.filter(valid_ratio(F.col("price_per_sq_meter")))


def pairs_from_priced(priced: DataFrame) -> DataFrame:
    """Weighted pairs of an already written priced table: equal rows counted once with ``w``."""
    cols = ["district", "card_id", "condition", "number_rooms", "furniture", "area",
            "price_uzs", "price_per_sq_meter"]
    return priced.groupBy(*cols).agg(F.count(F.lit(1)).alias("w"))


def join_audit(cleaned: DataFrame, details: DataFrame) -> DataFrame:
    """Per (district, card_id) on both sides: detail rows, listing rows and their product."""
    d = details.groupBy("district", "card_id").agg(F.count(F.lit(1)).alias("detail_rows")).alias("d")
    l = cleaned.groupBy("district", "card_id").agg(F.count(F.lit(1)).alias("listing_rows")).alias("l")
    return d.join(l, _on_key(d, l)).select(
        F.col("d.district").alias("district"), F.col("d.card_id").alias("card_id"),
        "detail_rows", "listing_rows",
        (F.col("detail_rows") * F.col("listing_rows")).alias("joined_rows"))
