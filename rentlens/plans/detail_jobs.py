"""Jobs over the ad-page archive: attributes, outcomes and details runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import captures, catalogue, details
from rentlens.plans import inputs
from rentlens.plans.listing_jobs import CleaningRun, ListingsBuild, run_build_listings, run_clean_listings
from rentlens.session import stored, work_path
from rentlens.sources import tables, writers
from rentlens.sources.details_files import read_details_files


def _usable_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = inputs.parsed_ads(spark, data_dir)
    return captures.distinct_captures(parsed.filter("parsed"))


def detail_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, area, furniture and condition of every usable ad-page capture."""
    return _usable_captures(spark, data_dir).select(
        "capture_id", "url", "card_id", "number_rooms", "area", "furniture", "condition")


def resolve_detail_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date of every usable ad-page capture, as of its fetch day."""
    return _usable_captures(spark, data_dir).select("capture_id", "date_text", "date", "parse_ok")


def route_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every distinct ad-page capture: ok, or the kind of failure."""
    return captures.distinct_captures(inputs.parsed_ads(spark, data_dir)).select(
        "capture_id", "url", "status", "outcome")


def latest_ad_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current capture of every ad URL with the number of captures."""
    latest = captures.latest_capture_per_url(inputs.parsed_ads(spark, data_dir), with_count=True)
    return latest.select("url", F.col("captures").cast("bigint"), "capture_id", "status",
                         "fetched_at", "outcome")


def pending_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listing rows without a details row for their district and id."""
    return details.pending_cards(inputs.cleaned(spark, data_dir), tables.card_details(spark, data_dir))


def _pending_with_pages(cleaned: DataFrame, existing: DataFrame, ad_pages: DataFrame) -> DataFrame:
    """Pending rows with their latest captures; no other page is parsed.

    The pending rows are stored, as they both choose the pages and receive them.
    """
    pending = stored(details.pending_cards(cleaned, existing), "pending")
    return details.attach_pages(pending, captures.parse_ad_pages(ad_pages, urls=pending))


def _attached(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pending_with_pages(inputs.cleaned(spark, data_dir), tables.card_details(spark, data_dir),
                               tables.ad_pages(spark, data_dir))


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending row with its ad page's latest capture and outcome."""
    return _attached(spark, data_dir).select(
        "district", "card_id", "url", "capture_id", "status", "fetched_on", "outcome")


def detail_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows whose page could not be used, with the reason."""
    return details.detail_failures(_attached(spark, data_dir))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs to fetch again, with their failure count, reason and last fetch day."""
    return details.refetch_list(details.detail_failures(_attached(spark, data_dir)),
                                tables.ad_pages(spark, data_dir))


def detail_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of a details run per district and overall."""
    cleaned = inputs.cleaned(spark, data_dir)
    existing = tables.card_details(spark, data_dir)
    attached = _pending_with_pages(cleaned, existing, tables.ad_pages(spark, data_dir))
    return details.detail_run_stats(cleaned, existing, attached)


@dataclass
class DetailsRun:
    details: DataFrame
    stats: DataFrame
    failures: DataFrame


def run_build_details(cleaned: DataFrame, existing: DataFrame, ad_pages: DataFrame,
                      output: str) -> DetailsRun:
    """Extract details for pending cleaned rows and append them to ``output``.

    The attached rows are written once to a run folder and read back: the
    statistics, the failure list and the appended rows all come from that one
    materialised result, taken before anything is appended.  ``output`` must
    already hold the existing details (``seed_details``); its files are never
    rewritten.  A rerun adds nothing for non-NULL ids already done.
    """
    spark = cleaned.sparkSession
    attached_path = f"{output}_runs/{_run_id()}"
    _pending_with_pages(cleaned, existing, ad_pages) \
        .write.mode("errorifexists").parquet(attached_path)
    attached = spark.read.parquet(attached_path)
    stats = writers.write_report(details.detail_run_stats(cleaned, existing, attached), output, "run_stats")
    failures = writers.write_report(details.detail_failures(attached), output, "failures")
    writers.append_by_district(details.new_details(attached), output)
    final = writers.read_partitioned(spark, output, schemas.DETAILS)
    return DetailsRun(final, stats, failures)


def _run_id() -> str:
    import uuid
    return uuid.uuid4().hex


def seed_details(existing: DataFrame, output: str) -> None:
    """Start a details table at ``output`` from existing rows."""
    existing.select(*schemas.DETAIL_COLUMNS).write.mode("errorifexists") \
        .partitionBy("district").parquet(output)


def build_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The details table after one run over the ad-page archive."""
    out = work_path(spark, "details", fresh=True)
    existing = tables.card_details(spark, data_dir)
    seed_details(existing, out)
    return run_build_details(inputs.cleaned(spark, data_dir), existing,
                             tables.ad_pages(spark, data_dir), out).details


@dataclass
class CollectionRun:
    listings: ListingsBuild
    cleaning: CleaningRun
    details: DetailsRun
    output: str


def run_collection(spark: SparkSession, data_dir: str) -> CollectionRun:
    """The whole collection chain: search pages to raw, cleaned, then new details.

    Each stage writes its table; a stage that yields no rows stops the chain
    with an error before later stages write anything.
    """
    root = work_path(spark, "chain", fresh=True)
    listings = run_build_listings(spark, data_dir, f"{root}/raw_listings")
    raw = listings.rows
    if raw.isEmpty():
        raise RuntimeError("no raw listings were built from the search pages")
    cleaning = run_clean_listings(raw.select(*schemas.LISTING_COLUMNS), f"{root}/cleaned_listings")
    if cleaning.rows.isEmpty():
        raise RuntimeError("cleaning left no listings")
    existing = tables.card_details(spark, data_dir)
    seed_details(existing, f"{root}/details")
    found = run_build_details(cleaning.rows, existing, tables.ad_pages(spark, data_dir), f"{root}/details")
    return CollectionRun(listings, cleaning, found, root)


def pages_to_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The details table after a whole collection run."""
    return run_collection(spark, data_dir).details.details


def collection_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stage of a collection run took in, removed, skipped, added and failed.

    It is put together from the reports that the stages store as they run, and is stored
    beside them.
    """
    run = run_collection(spark, data_dir)
    report = details.collection_report(run.listings.stats, run.cleaning.stats, run.details.stats,
                                       tables.districts(spark, data_dir))
    return writers.write_report(report, f"{run.output}/details", "collection_run")


@dataclass
class DetailsLoad:
    records: DataFrame
    errors: DataFrame


def run_load_details(files: DataFrame, output: str) -> DetailsLoad:
    """Load saved details files: good records start a details table at ``output``, bad ones an error table.

    The files are read once, into a table of all records that both are written from.
    """
    records = stored(read_details_files(files), "details_records")
    seed_details(records.filter(F.col("problem").isNull()), output)
    bad = records.filter(F.col("problem").isNotNull()).select("file_id", "district", "record_no", "problem")
    return DetailsLoad(records, writers.write_report(bad, output, "errors"))


def load_details_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the saved details files, with what is wrong with it, if anything."""
    return run_load_details(tables.details_files(spark, data_dir), work_path(spark, "loaded_details", fresh=True)).records


def refresh_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details rows brought up to date with the latest usable ad pages, and written by district."""
    refreshed = stored(catalogue.refresh_details(tables.card_details(spark, data_dir), inputs.parsed_ads(spark, data_dir)),
                       "refreshed")
    seed_details(refreshed, work_path(spark, "refreshed_details", fresh=True))
    return refreshed


def replay_details_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily details run day by day over the ad-page archive.

    Days are the distinct fetch days of the archive.  Each day's run sees only
    captures fetched on or before it and treats the details table built so far
    as done, so an ad is done on the first day its latest page was usable.
    The day loop is expressed without a driver loop: for every cleaned row the
    first day whose latest capture is 'ok' is found with one aggregation, and
    a (district, id) pair is appended on that day only; NULL ids are never
    done, so they are appended on every day their latest capture is 'ok'.
    """
    from rentlens.plans.replay import replay_details
    return replay_details(inputs.cleaned(spark, data_dir), tables.card_details(spark, data_dir),
                          inputs.parsed_ads(spark, data_dir))
