"""Details runs: pending listing rows, their ad pages, new details rows and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.captures import OUTCOME_OK, latest_capture_per_url
from rentlens.operators.skew import split_hot_join
from rentlens.schemas import DETAIL_COLUMNS, LISTING_COLUMNS

_KEY = ["district", "card_id"]


def done_keys(details: DataFrame) -> DataFrame:
    """Distinct (district, card_id) pairs that already have details; NULL ids never count."""
    return details.filter(F.col("card_id").isNotNull()).select(*_KEY).distinct()


def pending_cards(cleaned: DataFrame, details: DataFrame,
                  hot_key_rows: int | None = None) -> DataFrame:
    """Cleaned rows whose exact (district, card_id) has no details row yet, repeats kept.

    A left anti join on the distinct done pairs.  NULL ids never match, so they
    are always pending.  The cleaned rows come out of an aggregation, so
    counting their keys up front would repeat the cleaning; by default a hot
    ad is left to adaptive skew-join splitting, which sizes partitions from
    the shuffle itself.  With ``hot_key_rows`` set, ads above that many rows
    are decided against a broadcast of their done pairs instead.
    """
    done = done_keys(details).select(F.col("district").alias("d_district"),
                                     F.col("card_id").alias("d_card_id"))
    on = (F.col("district") == F.col("d_district")) & (F.col("card_id") == F.col("d_card_id"))
    if hot_key_rows is None:
        return cleaned.join(done, on, "left_anti").select(*LISTING_COLUMNS)
    return split_hot_join(cleaned, done, _KEY, ["d_district", "d_card_id"], on, "left_anti",
                          threshold=hot_key_rows).select(*LISTING_COLUMNS)


def attach_pages(pending: DataFrame, parsed_captures: DataFrame) -> DataFrame:
    """Each pending row with the latest capture of exactly its URL, or NULLs without one."""
    latest = latest_capture_per_url(parsed_captures)
    return pending.join(latest, "url", "left").select(
        pending["district"], pending["card_id"], "url",
        latest["capture_id"], latest["status"], latest["fetched_on"], latest["outcome"],
        latest["number_rooms"], latest["area"], latest["furniture"], latest["condition"],
        latest["date"])


def new_details(attached: DataFrame) -> DataFrame:
    """Details rows of the pending rows whose capture is usable."""
    return attached.filter(F.col("outcome") == OUTCOME_OK).select(*DETAIL_COLUMNS)


def detail_failures(attached: DataFrame) -> DataFrame:
    """Pending rows whose page could not be used, with the reason."""
    return attached.filter(F.col("outcome").isNull() | (F.col("outcome") != OUTCOME_OK)).select(
        "district", "card_id", "url", "status",
        F.coalesce(F.col("outcome"), F.lit("no_capture")).alias("reason"))


def refetch_list(failures: DataFrame, ad_pages: DataFrame) -> DataFrame:
    """Distinct failed URLs with their failure count, reason and latest fetch day."""
    latest = latest_capture_per_url(ad_pages.select("url", "fetched_at", "capture_id", "fetched_on")).select(
        "url", F.col("fetched_on").alias("last_fetched_on"))
    per_url = failures.groupBy("url").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.min("reason").alias("reason"))
    return per_url.join(latest, "url", "left").select(
        "url", F.col("failed_rows").cast("bigint"), "reason", "last_fetched_on")


def build_details(cleaned: DataFrame, details: DataFrame, parsed_captures: DataFrame) -> DataFrame:
    """The final details table: every existing row plus one per successful pending row."""
    attached = attach_pages(pending_cards(cleaned, details), parsed_captures)
    return details.select(*DETAIL_COLUMNS).unionByName(new_details(attached))


def detail_run_stats(cleaned: DataFrame, details: DataFrame, attached: DataFrame) -> DataFrame:
    """Counts of a details run per district and overall, taken before anything is written.

    total = skipped + successful + failed, and final = previous + successful.
    """
    done = done_keys(details).withColumn("is_done", F.lit(True))
    listing_side = (cleaned.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"))
                    .join(done, _KEY, "left")
                    .groupBy("district").agg(
                        F.sum("n").alias("total"),
                        F.sum(F.when(F.col("is_done"), F.col("n")).otherwise(0)).alias("skipped")))
    runs = attached.groupBy("district").agg(
        F.count_if(F.col("outcome") == OUTCOME_OK).alias("successful"),
        F.count_if(F.col("outcome").isNull() | (F.col("outcome") != OUTCOME_OK)).alias("failed"))
    existing = details.groupBy("district").agg(
        F.count(F.lit(1)).alias("previous"),
        F.count_distinct("card_id").alias("done_ids"))
    per_district = (listing_side.join(runs, "district", "full")
                    .join(existing, "district", "full")
                    .select("district",
                            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("total", "skipped", "successful", "failed",
                                        "previous", "done_ids")]))
    counted = ("total", "skipped", "successful", "failed", "previous", "done_ids")
    # Distinct (district, id) pairs are the per-district distinct ids summed, so
    # the overall row is a rollup of the per-district rows: one pass, no join.
    out = (per_district.rollup("district")
           .agg(*[F.sum(c).alias(c) for c in counted], F.grouping_id().alias("_g"))
           .select(F.when(F.col("_g") == 0, F.col("district")).alias("district"), *counted))
    return out.select(
        "district",
        *[F.col(c).cast("bigint") for c in ("total", "skipped", "successful", "failed", "previous")],
        (F.col("previous") + F.col("successful")).cast("bigint").alias("final"),
        F.col("done_ids").cast("bigint"))


def collection_report(crawls: DataFrame, cleaning: DataFrame, runs: DataFrame, districts: DataFrame) -> DataFrame:
    """The reports of all stages of a run side by side, per district and, with NULL for it, in total.

    Every district of ``districts`` or with stored details has a row; counts without rows are 0.
    """
    names = districts.select("district_id", "district")
    crawled = (crawls.filter(F.col("crawl_id").isNotNull()).join(names, "district_id").groupBy("district")
               .agg(F.count(F.lit(1)).alias("crawls"), F.sum("failed_crawls").alias("failed_crawls")))
    cleaned = cleaning.select("district", F.col("rows_in").alias("raw_rows"), "rows_removed", F.col("rows_out").alias("cleaned_rows"))
    done = runs.select("district", "skipped", "successful", "failed", F.col("previous").alias("previous_rows"),
                       F.col("final").alias("final_rows"))
    every = names.select("district").union(runs.select("district")).filter(F.col("district").isNotNull()).distinct()
    for stage in (crawled, cleaned, done):
        every = every.join(stage, "district", "left")
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in every.columns[1:]]
    return every.rollup("district").agg(*counts)
