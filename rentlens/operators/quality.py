"""Data-quality profiles and audits of the listing and details tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens import config
from rentlens.functions import prices
from rentlens.functions.text import nullif_empty

# A digit, one white-space character and a digit: an area written with digit groups.
GROUPED_DIGITS = r"(?U)\d\s\d"


def normalize_currency(raw: DataFrame, local_currency: str = config.LOCAL_CURRENCY,
                       rate: float = config.EXCHANGE_RATE) -> DataFrame:
    """Every listing amount in local money, one row per listing row."""
    return raw.select("price_value", "price_currency",
                      prices.price_uzs(F.col("price_value"), F.col("price_currency"),
                                       local_currency, rate).alias("price_uzs"))


def numeric_area(details: DataFrame) -> DataFrame:
    """Every details row with the first number of its area text."""
    return details.select("card_id", "district", "area",
                          prices.area_value(F.col("area")).alias("area_value"))


def price_text_audit(raw: DataFrame, local_currency: str = config.LOCAL_CURRENCY) -> DataFrame:
    """Per stored currency token (NULL its own group): rows, amounts, converted rows, range."""
    has_amount = F.col("price_value").isNotNull()
    local = F.coalesce(F.col("price_currency") == F.lit(local_currency), F.lit(False))
    return raw.groupBy("price_currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_amount).alias("with_amount"),
        F.count_if(has_amount & ~local).alias("converted"),
        F.min("price_value").alias("min_amount"),
        F.max("price_value").alias("max_amount"))


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Per district: rows minus distinct whole rows."""
    distinct = df.distinct().groupBy("district").agg(F.count(F.lit(1)).alias("_distinct"))
    return distinct


def listing_quality_report(raw: DataFrame) -> DataFrame:
    """Per district of the raw listings: priceless, negotiable, missing ids, repeats, top id weight."""
    listings = raw.withColumn("price_raw", nullif_empty(F.col("price_raw")))
    per_id = (listings.filter(F.col("card_id").isNotNull())
              .groupBy("district", "card_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("district").agg(F.count(F.lit(1)).alias("distinct_ids"),
                                       F.max("n").alias("top_id_rows")))
    base = listings.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price_raw").isNull() & F.col("price_value").isNull()).alias("priceless_rows"),
        F.count_if(F.col("price_raw").isNotNull() & F.col("price_value").isNull()).alias("negotiable_rows"),
        F.count_if(F.col("card_id").isNull()).alias("null_ids"))
    return (base.join(_repeated_rows(listings), "district", "left")
            .join(per_id, "district", "left")
            .select("district", "rows", "priceless_rows", "negotiable_rows", "null_ids",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
                    F.coalesce("top_id_rows", F.lit(0)).cast("bigint").alias("top_id_rows")))


def details_quality_report(details: DataFrame) -> DataFrame:
    """Per district of the details: repeats, missing ids, unreadable or suspect areas, outliers."""
    area = prices.area_value(F.col("area"))
    base = details.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("card_id").alias("distinct_ids"),
        F.count_if(F.col("card_id").isNull()).alias("null_ids"),
        F.count_if(area.isNull()).alias("area_missing"),
        F.count_if(area < 10).alias("area_under_10"),
        F.count_if(F.coalesce(F.col("area").rlike(GROUPED_DIGITS), F.lit(False))).alias("grouped_digit_areas"),
        F.count_if(F.col("condition").isNull()).alias("condition_missing"),
        F.count_if(F.col("number_rooms") > 10).alias("rooms_over_10"))
    return base.join(_repeated_rows(details), "district", "left").select(
        "district", "rows", "distinct_ids", "null_ids",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "area_missing", "area_under_10", "grouped_digit_areas", "condition_missing",
        "rooms_over_10")


def suspect_areas(details: DataFrame) -> DataFrame:
    """Details rows whose area has digit groups or reads below 10, per (district, id, area)."""
    area = prices.area_value(F.col("area"))
    grouped = F.coalesce(F.col("area").rlike(GROUPED_DIGITS), F.lit(False))
    reason = F.when(grouped, "grouped_digits").when(area < 10, "under_10")
    flagged = details.select("district", "card_id", "area", area.alias("area_value"),
                             reason.alias("reason")).filter(F.col("reason").isNotNull())
    return flagged.groupBy("district", "card_id", "area").agg(
        F.first("area_value").alias("area_value"), F.first("reason").alias("reason"),
        F.count(F.lit(1)).alias("rows"))


def cross_district_ads(cleaned: DataFrame) -> DataFrame:
    """Ids listed in two or more districts, with the sorted district list and row count.

    The per-id district set is bounded by the number of districts.
    """
    per_id = cleaned.filter(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.array_sort(F.collect_set("district")).alias("districts"),
        F.count(F.lit(1)).alias("rows"))
    return per_id.select("card_id", F.size("districts").cast("int").alias("n_districts"),
                         "districts", "rows").filter(F.col("n_districts") >= 2)


def case_colliding_ids(raw: DataFrame, details: DataFrame) -> DataFrame:
    """Groups of distinct ids that differ only in letter case; they stay separate ads."""
    ids = (raw.select("card_id").unionByName(details.select("card_id"))
           .filter(F.col("card_id").isNotNull()).distinct())
    groups = ids.groupBy(F.lower("card_id").alias("id_lower")).agg(
        F.array_sort(F.collect_list("card_id")).alias("ids"))
    return groups.select("id_lower", "ids", F.size("ids").cast("int").alias("n_ids")).filter(
        F.col("n_ids") >= 2)


def daily_new_listings(cleaned: DataFrame) -> DataFrame:
    """Ads counted once per district on their earliest posting date."""
    first = (cleaned.filter(F.col("card_id").isNotNull() & F.col("posted_date").isNotNull())
             .groupBy("district", "card_id").agg(F.min("posted_date").alias("posted_date")))
    return first.groupBy("district", "posted_date").agg(F.count(F.lit(1)).alias("new_ads"))
