"""Streaming jobs over the page archives and the listing and details tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import config, schemas
from rentlens.functions.html import spread_for_parsing
from rentlens.operators import captures, cards, cleaning, details, pricing
from rentlens.plans import inputs
from rentlens.session import file_system, work_path
from rentlens.sources import tables
from rentlens.operators.dims import broadcast_if_small, district_names
from rentlens.streaming.common import BATCH_BYTES, run_until_caught_up, stream_of
from rentlens.streaming.versions import VersionedTable

def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name pattern of one table's files in a data folder.

    A table is a single file or, once it is larger, a folder of part files.
    """
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    files, path = file_system(spark, f"{folder}/{file}")
    if files.getFileStatus(path).isDirectory():
        return f"{folder}/{file}", None
    return folder, file


def _batches_into(table: VersionedTable, prepare=lambda batch, batch_id: batch):
    """A sink that publishes each batch, once prepared, as the next version of ``table``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_id, prepare(batch, batch_id))
    return add


def _totals_into(table: VersionedTable):
    """A sink whose every batch holds all totals and replaces ``table`` whole."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch_id, batch)
    return replace


# --- raw listings from the search-page archive --------------------------------------

def stream_build_listings_to(spark: SparkSession, pages: tuple[str, str | None], districts: DataFrame,
                             root: str, max_pages: int = config.MAX_PAGES,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build raw listings from a search-page stream into ``root``/listings, by district.

    Each batch parses its own pages and publishes their cards.  Once the stream has caught
    up, the listings follow from the latest capture of every page, so a late capture that
    moves a crawl's cutoff revises its rows.  The new listings replace the old ones whole.
    """
    names = district_names(districts)

    def parsed(batch: DataFrame, _=None) -> DataFrame:
        scoped = (spread_for_parsing(batch).filter(F.col("page").between(1, max_pages))
                  .join(names, "district_id"))
        return cards.parse_search_pages(scoped)

    found = VersionedTable(spark, f"{root}/pages", parsed(spark.createDataFrame([], schemas.SEARCH_PAGES)).schema,
                           merge=cards.latest_page_captures)
    stream = stream_of(spark, pages[0], schemas.SEARCH_PAGES, pages[1], batch_bytes)
    run_until_caught_up(stream.writeStream.foreachBatch(_batches_into(found, parsed)), f"{root}/checkpoint")
    rows = cards.listing_rows(cards.kept_pages(cards.latest_page_captures(found.read())))
    listings = VersionedTable(spark, f"{root}/listings", rows.schema, by=("district",))
    if found.version() is not None:
        listings.replace(found.version(), rows)
    return listings.read()


def stream_build_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings built by streaming the search-page archive."""
    root = work_path(spark, "stream_build_listings", fresh=True)
    out = stream_build_listings_to(spark, _source(spark, data_dir, "search_pages"),
                                   tables.districts(spark, data_dir), root)
    return out.select(*schemas.LISTING_COLUMNS, "capture_id", "card_no", "fetched_on")


# --- cleaning a raw-listing stream --------------------------------------------------

def stream_clean_listings_to(spark: SparkSession, raw: tuple[str, str | None], root: str,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Clean a raw-listing stream into the tables ``root``/priced and ``root``/lone.

    Rows with a price always stay and are only passed on.  Whether a priceless row is the
    only row of its ad is kept in Spark's state store, one entry for each ad.  A batch reads
    and updates the entries of its own ads alone, and reports those with priceless rows.  The
    last report of an ad counts, so a row that looked alone vanishes once another one arrives.
    """
    rows = cleaning.blank_prices_to_null(stream_of(spark, raw[0], schemas.LISTINGS, raw[1], batch_bytes))
    priced = VersionedTable(spark, f"{root}/priced", schemas.LISTINGS)
    run_until_caught_up(rows.filter(~cleaning.priceless()).writeStream.foreachBatch(_batches_into(priced)),
                        f"{root}/checkpoint_priced")

    def last_reports(reports: DataFrame) -> DataFrame:
        report = F.struct(*[c for c in reports.columns if c not in ("district", "card_id")])
        return reports.groupBy("district", "card_id").agg(F.max_by(report, "batch").alias("last")).select(
            "district", "card_id", "last.*")

    ads = cleaning.key_counts(rows)
    schema = ads.withColumn("batch", F.lit(0).cast("long")).schema
    lone = VersionedTable(spark, f"{root}/lone", schema, merge=last_reports)
    sink = _batches_into(lone, lambda batch, batch_id: batch.filter("n_priceless > 0").withColumn(
        "batch", F.lit(batch_id).cast("long")))
    run_until_caught_up(ads.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint_lone")
    return priced.read().unionByName(last_reports(lone.read()).filter("n = 1").select("row.*"))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings maintained from a stream of raw listing rows."""
    root = work_path(spark, "stream_clean_listings", fresh=True)
    return stream_clean_listings_to(spark, _source(spark, data_dir, "raw_listings"), root)


# --- running means as details arrive ------------------------------------------------

def stream_price_means_to(spark: SparkSession, details_src: tuple[str, str | None], cleaned: DataFrame,
                          districts: DataFrame, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Maintain sums behind the mean price per square metre as details rows stream in.

    Each arriving details row joins the static cleaned listings of its
    (district, card_id), reduced once, before the stream starts, to distinct
    prices with counts.  The
    streaming aggregation keeps, per (district, condition), the weighted sum
    of ratios and the row count, which are additive; the checkpointed state
    makes a restart neither lose nor double-count a row.
    """
    # The static side is reduced and written once; a stream-static join would
    # otherwise recompute the cleaning for every micro-batch.
    pricing.listing_weights(cleaned).write.mode("overwrite").parquet(f"{root}/listing_weights")
    weights = spark.read.parquet(f"{root}/listing_weights")
    stream = stream_of(spark, details_src[0], schemas.DETAILS, details_src[1], batch_bytes)
    pairs = pricing.weighted_pairs(None, stream, districts, reduce_details=False,
                                   detail_cols=("condition",), listing_side=weights)
    sums = pairs.groupBy("district", "condition").agg(
        F.sum(F.col("price_per_sq_meter") * F.col("w")).alias("ppm_sum"),
        F.sum("w").alias("rows"))

    table = VersionedTable(spark, f"{root}/sums", sums.schema)
    run_until_caught_up(sums.writeStream.outputMode("complete").foreachBatch(_totals_into(table)),
                        f"{root}/checkpoint")
    result = table.read()
    means = result.select("district", "condition",
                          (F.col("ppm_sum") / F.col("rows")).alias("avg_price_per_sq_meter"),
                          F.col("rows").cast("bigint"))
    named = districts.select("district", "display_name", "position")
    return means.join(broadcast_if_small(named), "district").select(
        "district", "display_name", "position", "condition", "avg_price_per_sq_meter", "rows")


def stream_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre kept current from a stream of details rows."""
    root = work_path(spark, "stream_price_means", fresh=True)
    return stream_price_means_to(spark, _source(spark, data_dir, "card_details"),
                                 inputs.cleaned(spark, data_dir),
                                 tables.districts(spark, data_dir), root)


# --- fetch health of both archives --------------------------------------------------

def _status_class(status: F.Column) -> F.Column:
    return (F.when(status.isNull(), "none")
            .when(status.between(200, 299), "2xx")
            .when(status.between(300, 399), "3xx")
            .when(status.between(400, 499), "4xx")
            .when(status.between(500, 599), "5xx")
            .otherwise("other"))


def stream_fetch_health_to(spark: SparkSession, search: tuple[str, str | None],
                           ads: tuple[str, str | None], root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Distinct captures per (archive, fetch day, status class) from both archive streams.

    Stored repeats are removed by a streaming de-duplication on the capture
    id; a late capture counts in its own fetch day, since the count has no
    watermark and is kept in checkpointed state.
    """
    def view(src: tuple[str, str | None], schema, kind: str) -> DataFrame:
        return stream_of(spark, src[0], schema, src[1], batch_bytes).select(
            F.lit(kind).alias("kind"), "capture_id", "fetched_on", "status")

    both = view(search, schemas.SEARCH_PAGES, "search").unionByName(
        view(ads, schemas.AD_PAGES, "ad"))
    counts = (both.dropDuplicates(["kind", "capture_id"])
              .groupBy("kind", "fetched_on", _status_class(F.col("status")).alias("status_class"))
              .agg(F.count(F.lit(1)).alias("captures")))

    table = VersionedTable(spark, f"{root}/counts", counts.schema)
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(_totals_into(table)),
                        f"{root}/checkpoint")
    return table.read().select(
        "kind", "fetched_on", "status_class", F.col("captures").cast("bigint"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture counts per archive, fetch day and status class, maintained as a stream."""
    root = work_path(spark, "stream_fetch_health", fresh=True)
    return stream_fetch_health_to(spark, _source(spark, data_dir, "search_pages"),
                                  _source(spark, data_dir, "ad_pages"), root)


# --- details from an ad-page stream -------------------------------------------------

def incremental_details_to(spark: SparkSession, pages: tuple[str, str | None], cleaned: DataFrame,
                           existing: DataFrame, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Details for pending listing rows, built from an ad-page stream into ``root``.

    The stream only tells which files are new.  Each batch picks the latest page of every
    pending ad from their narrow columns, parses those pages and publishes what they hold
    as one version of the captures table.  So batches never read earlier ones again, and a
    stop at any point leaves a whole table.  The details follow from the latest capture of
    each ad over all batches, whatever order they came in.
    """
    pending_path = f"{root}/pending"
    details.pending_cards(cleaned, existing).write.mode("overwrite").parquet(pending_path)
    pending = spark.read.schema(schemas.LISTINGS).parquet(pending_path)
    empty = captures.parse_ad_pages(spark.createDataFrame([], schemas.AD_PAGES))
    found = VersionedTable(spark, f"{root}/captures", empty.schema, merge=captures.latest_capture_per_url)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = [unquote(row.file) for row in batch.distinct().collect()]
        if new:
            fresh = spark.read.schema(schemas.AD_PAGES).parquet(*new)
            found.append(batch_id, captures.parse_ad_pages(fresh, urls=pending))

    stream = (stream_of(spark, pages[0], schemas.AD_PAGES, pages[1], batch_bytes)
              .select(F.col("_metadata.file_path").alias("file")))
    run_until_caught_up(stream.writeStream.foreachBatch(add), f"{root}/checkpoint")
    new_rows = details.new_details(details.attach_pages(pending, found.read()))
    return existing.select(*schemas.DETAIL_COLUMNS).unionByName(new_rows)


def incremental_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details built from the ad-page archive read as a stream."""
    root = work_path(spark, "incremental_details", fresh=True)
    return incremental_details_to(spark, _source(spark, data_dir, "ad_pages"),
                                  inputs.cleaned(spark, data_dir),
                                  tables.card_details(spark, data_dir), root)

