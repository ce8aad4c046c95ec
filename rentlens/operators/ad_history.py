"""What the archives tell about an ad over time: its prices, and when it was online."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import prices

# An ad page that answers so has been taken down.
GONE_STATUSES = (404, 410)


def price_history(cards: DataFrame) -> DataFrame:
    """One row per period in which an ad's advertised rent stayed the same.

    ``cards`` are the result cards of the search pages.  The last card of each day counts,
    so even an ad at the top of every page has no more rows than the archive has days when
    its periods are cut.  Days on which an ad was not seen don't end a period.
    """
    amount = prices.price_fields(F.col("price_text"))
    priced = cards.filter(F.col("card_id").isNotNull()).withColumn("price", amount).filter(
        F.col("price.price_value").isNotNull())
    shown = F.struct(prices.price_uzs(F.col("price.price_value"), F.col("price.price_currency")).alias("price_uzs"), "price_text")
    days = (priced.groupBy("card_id", F.col("fetched_on").alias("day"))
            .agg(F.max_by(shown, F.struct("fetched_at", "capture_id", "card_no")).alias("shown"))
            .select("card_id", "day", "shown.*"))
    in_time = Window.partitionBy("card_id").orderBy("day")
    before = F.lag("price_uzs").over(in_time)
    starts = days.withColumn("before", before).withColumn(
        "starts", (F.col("before").isNull() | (F.col("before") != F.col("price_uzs"))).cast("int"))
    return (starts.withColumn("period_no", F.sum("starts").over(in_time).cast("int"))
            .groupBy("card_id", "period_no")
            .agg(F.min_by(F.struct("price_uzs", "price_text", "before"), "day").alias("first"),
                 F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.count(F.lit(1)).alias("days"))
            .select("card_id", "period_no", "first.price_uzs", "first.price_text", "from_day", "to_day", "days",
                    F.col("first.before").alias("previous_price_uzs")))


def ad_lifecycle(cards: DataFrame, ad_captures: DataFrame) -> DataFrame:
    """When each ad was first and last seen online, and when it was found taken down.

    A card on a search page or an ad page with parameters is a sighting.  A missing ad page
    or one without parameters reports the ad as gone, unless it was seen again later.
    Failed fetches and pages that can't be read say nothing.
    """
    usable = (F.col("status") == 200) & F.col("error").isNull()
    pages = ad_captures.filter(F.col("card_id").isNotNull()).select(
        "card_id", F.lit("ad").alias("kind"), "capture_id", "fetched_at",
        (usable & F.col("has_parameters")).alias("seen"),
        (F.col("status").isin(*GONE_STATUSES) | (usable & ~F.col("has_parameters"))).alias("gone"))
    listed = cards.filter(F.col("card_id").isNotNull()).select("card_id", F.lit("search").alias("kind"), "capture_id", "fetched_at")
    seen = (listed.unionByName(pages.filter("seen").drop("seen", "gone"))
            .groupBy("card_id", "kind", "capture_id").agg(F.min("fetched_at").alias("fetched_at"))
            .groupBy("card_id").agg(F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
                                    F.count(F.lit(1)).alias("sightings")))
    gone = (pages.filter("gone").select("card_id", F.col("fetched_at").alias("reported_at")).join(seen, "card_id")
            .filter(F.col("reported_at") > F.col("last_seen_at"))
            .groupBy("card_id").agg(F.min("reported_at").alias("gone_at")))
    return seen.join(gone, "card_id", "left").select(
        "card_id", "first_seen_at", "last_seen_at", "gone_at", "sightings",
        F.date_diff(F.coalesce("gone_at", "last_seen_at"), "first_seen_at").alias("days_online"))
