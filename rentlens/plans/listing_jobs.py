"""Jobs over the search-page archive and the listing tables."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import config, schemas
from rentlens.functions import dates, footer, prices
from rentlens.operators import cards, cleaning
from rentlens.operators.cards import fetched_ok
from rentlens.operators.dims import district_names, restrict_ids
from rentlens.session import work_path
from rentlens.sources import csv_files, tables, writers
from rentlens.sources.district_files import export_by_district
from rentlens.sources.row_choice import address, rows_at

log = logging.getLogger(__name__)

RAW_OUTPUT_COLUMNS = schemas.LISTING_COLUMNS + ["capture_id", "card_no", "fetched_on"]


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.explode_cards(tables.search_pages(spark, data_dir))


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result card of every usable search-page capture."""
    return _cards(spark, data_dir).select(
        "capture_id", "card_no", "district_id", "fetched_on", "title", "url",
        "price_text", "footer_text", "card_id")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and currency token of every card's price text."""
    c = _cards(spark, data_dir)
    return c.select("capture_id", "card_no", "price_text",
                    prices.price_value(F.col("price_text")).alias("price_value"),
                    prices.price_currency(F.col("price_text")).alias("price_currency"))


def split_location_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location text and posting-date text of every card's footer."""
    c = _cards(spark, data_dir).withColumn("f", footer.split_footer(F.col("footer_text")))
    return c.select("capture_id", "card_no", "footer_text", "f.location_text", "f.posted_date_raw")


def resolve_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting date and time of every card, as of its page's fetch day."""
    c = _cards(spark, data_dir).withColumn("f", footer.split_footer(F.col("footer_text")))
    c = c.withColumn("p", dates.resolve_posted_date(F.col("f.posted_date_raw"), F.col("fetched_on")))
    return c.select("capture_id", "card_no", F.col("f.posted_date_raw").alias("posted_date_raw"),
                    "p.posted_date", "p.time_raw")


def valid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with a link, tagged with their page's district."""
    return cards.valid_cards(_cards(spark, data_dir), tables.districts(spark, data_dir))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both page archives as one table of distinct captures with their fetch status.

    Captures stored twice are found by their ids alone; the pages are read in place.
    """
    def distinct(archive: DataFrame, kind: str) -> DataFrame:
        firsts = archive.select("capture_id", address().alias("at")).groupBy("capture_id").agg(F.min("at").alias("at"))
        return rows_at(archive, firsts).withColumn("kind", F.lit(kind))

    both = distinct(tables.search_pages(spark, data_dir), "search").unionByName(
        distinct(tables.ad_pages(spark, data_dir), "ad"), allowMissingColumns=True)
    return both.select("kind", "capture_id", "district_id", "page", "url", "status", "error", "html", "fetched_at",
                       "fetched_on", fetched_ok().alias("fetched_ok"))


def page_plan(spark: SparkSession, data_dir: str, district_ids: list[int] | None = None,
              max_pages: int = config.MAX_PAGES) -> DataFrame:
    """The search pages a crawl of the chosen districts should request."""
    return cards.page_plan(tables.districts(spark, data_dir), district_ids, max_pages)


def select_districts(spark: SparkSession, data_dir: str,
                     district_ids: list[int] | None = (41, 39, 99)) -> DataFrame:
    """Archived search-page captures of the requested district ids (unknown ids ignored)."""
    ids = list(district_ids) if district_ids is not None else None
    return cards.select_districts(tables.search_pages(spark, data_dir),
                                  tables.districts(spark, data_dir), ids)


def pagination_cutoff(spark: SparkSession, data_dir: str,
                      max_pages: int = config.MAX_PAGES) -> DataFrame:
    """Kept pages of every crawl: the unbroken run of good pages from page 1."""
    return cards.pagination_cutoff(tables.search_pages(spark, data_dir),
                                   tables.districts(spark, data_dir), max_pages)


def crawl_stats(spark: SparkSession, data_dir: str, max_pages: int = config.MAX_PAGES) -> DataFrame:
    """Pages kept, cards and stop reason per crawl, with district and overall totals."""
    return cards.crawl_stats(tables.search_pages(spark, data_dir),
                             tables.districts(spark, data_dir), max_pages)


@dataclass
class ListingsBuild:
    rows: DataFrame
    stats: DataFrame


def run_build_listings(spark: SparkSession, data_dir: str, output: str,
                       district_ids: list[int] | None = None,
                       max_pages: int = config.MAX_PAGES) -> ListingsBuild:
    """Search pages to raw listings, written to ``output`` partitioned by district.

    Only the crawled districts are replaced; one that yields no card has its
    partition emptied.  Failed pages end their crawl and are reported in the
    statistics; they never stop other districts.  The rows are read back from
    the written table, so the HTML is parsed once.
    """
    pages = tables.search_pages(spark, data_dir)
    districts = tables.districts(spark, data_dir)
    if district_ids:
        pages = pages.filter(F.col("district_id").isin([int(i) for i in district_ids]))
    # Parse every page once into a written table; rows and statistics both
    # read it, and a lost executor recomputes from it rather than from HTML.
    table_path = f"{output}_runs/{uuid.uuid4().hex}/pages"
    table = writers.write_table(cards.page_table(pages, districts, max_pages, district_ids), table_path)
    kept = cards.kept_pages(table)
    # Crawled districts whose crawls kept no page yield no rows: clear them.
    without_rows = [r["district"] for r in table.select("district").distinct()
                    .join(kept.select("district").distinct(), "district", "left_anti").collect()]
    rows = cards.listing_rows(kept).select(*RAW_OUTPUT_COLUMNS)
    writers.write_by_district(rows, output, without_rows)
    written = writers.read_partitioned(spark, output, rows.schema)
    # A crawl counts even if all its archived pages lie beyond ``max_pages``.
    crawls = pages.join(district_names(restrict_ids(districts, district_ids)), "district_id", "left_semi")
    stats = writers.write_report(cards.crawl_stats_of(table, max_pages, crawls), output, "crawl_stats")
    return ListingsBuild(written, stats)


def build_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing rows built from the search-page archive with default parameters."""
    out = work_path(spark, "raw_listings", fresh=True)
    return run_build_listings(spark, data_dir, out).rows


@dataclass
class CleaningRun:
    rows: DataFrame
    stats: DataFrame


def run_clean_listings(raw: DataFrame, output: str, district: str | None = None) -> CleaningRun:
    """Clean raw listings and write them by district, replacing those districts.

    With ``district`` only that district is read, cleaned and replaced; every
    other district's cleaned output stays untouched.  A district without raw
    rows has its cleaned partition emptied.
    """
    if district is not None:
        raw = raw.filter(F.col("district") == district)
    cleaned = cleaning.clean_listings(raw)
    # A district whose raw rows all vanish cannot happen (a lone priceless row
    # stays), but a requested district without raw rows must be cleared.
    clear = None
    if district is not None and raw.isEmpty():
        log.warning("district %s has no raw listings; its cleaned output is cleared", district)
        clear = [district]
    writers.write_by_district(cleaned, output, clear)
    spark = raw.sparkSession
    written = writers.read_partitioned(spark, output, schemas.LISTINGS)
    if district is not None:
        written = written.filter(F.col("district") == district)
    return CleaningRun(written, writers.write_report(cleaning.cleaning_stats(raw), output, "cleaning_stats"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings of every district, written by district and read back."""
    out = work_path(spark, "cleaned_listings", fresh=True)
    return run_clean_listings(tables.raw_listings(spark, data_dir), out).rows


def clean_one_district(spark: SparkSession, data_dir: str, district: str = "oldtown") -> DataFrame:
    """One district's cleaned listings, cleaned and replaced on their own."""
    out = work_path(spark, "cleaned_listings", fresh=True)
    return run_clean_listings(tables.raw_listings(spark, data_dir), out, district).rows


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by cleaning per district and in total."""
    return cleaning.cleaning_stats(tables.raw_listings(spark, data_dir))


def export_district_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings and details as one CSV file per district, with a manifest of the files.

    Records and empty fields are counted on the rows read back from the files.
    """
    folder = work_path(spark, "district_csv", fresh=True)
    exports = (
        ("cleaned", cleaning.clean_listings(tables.raw_listings(spark, data_dir)), csv_files.CLEANED_SUFFIX,
         csv_files.read_cleaned_listings_csv),
        ("details", tables.card_details(spark, data_dir), csv_files.DETAILS_SUFFIX, csv_files.read_details_csv),
    )
    manifests = []
    for kind, rows, suffix, read in exports:
        files = export_by_district(rows, folder, suffix)
        back = read(spark, folder)
        empty = sum((F.col(c).isNull().cast("bigint") for c in back.columns if c != "district"), F.lit(0))
        counts = back.groupBy("district").agg(F.count(F.lit(1)).alias("records"), F.sum(empty).alias("empty_fields"))
        manifests.append(files.join(counts, "district", "left").select(
            F.lit(kind).alias("kind"), "district", "file_name", "has_bom", "header",
            F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("empty_fields", F.lit(0)).alias("empty_fields")))
    return manifests[0].unionByName(manifests[1])
