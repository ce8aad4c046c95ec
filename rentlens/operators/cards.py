"""Search-result pages: cards, the pagination cutoff and the listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens import config
from rentlens.functions import dates, footer, prices
from rentlens.functions.html import cards_of, spread_for_parsing
from rentlens.operators.dims import district_names, restrict_ids
from rentlens.session import stored


def fetched_ok(status="status", error="error", html="html"):
    """True when a capture is a usable page: status 200, no error, a body; never NULL."""
    ok = (F.col(status) == 200) & F.col(error).isNull() & F.col(html).isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_search_pages(pages: DataFrame, base_url: str = config.BASE_URL) -> DataFrame:
    """Add ``cards`` (parsed from status-200 pages with a body) and drop the HTML.

    Each page is parsed exactly once; everything downstream carries only the
    small card structs.  Callers spread a small scan over the cores first
    (``spread_for_parsing``), before any filter or join.
    """
    parsed = pages.withColumn(
        "cards", cards_of(F.when(F.col("status") == 200, F.col("html")), base_url))
    return (parsed
            .withColumn("url_cards",
                        F.coalesce(F.size(F.filter("cards", lambda c: c["url"].isNotNull())),
                                   F.lit(0)))
            .withColumn("html_present", F.col("html").isNotNull())
            .drop("html"))


def _card_columns() -> list:
    card = F.col("card")
    return [
        card["title"].alias("title"),
        card["url"].alias("url"),
        card["price_text"].alias("price_text"),
        card["footer_text"].alias("footer_text"),
        prices.card_id_from_url(card["url"]).alias("card_id"),
    ]


def explode_cards(pages: DataFrame, base_url: str = config.BASE_URL) -> DataFrame:
    """One row per card hit of every distinct, usable search-page capture.

    Stored repeats of a capture are removed after parsing, on the small card
    arrays rather than on the HTML.
    """
    usable = spread_for_parsing(pages).filter(
        (F.col("status") == 200) & F.col("html").isNotNull())
    parsed = (usable.select("capture_id", "district_id", "fetched_on", "fetched_at",
                            cards_of(F.col("html"), base_url).alias("cards"))
              .dropDuplicates(["capture_id"]))
    return parsed.select(
        "capture_id",
        F.posexplode("cards").alias("card_no", "card"),
        "district_id", "fetched_on", "fetched_at",
    ).select("capture_id", F.col("card_no").cast("int"), "district_id", "fetched_on", "fetched_at",
             *_card_columns())


def valid_cards(cards: DataFrame, districts: DataFrame) -> DataFrame:
    """Cards with a link, tagged with their page's district id and slug."""
    names = district_names(districts).withColumnRenamed("district", "district_name")
    return (cards.filter(F.col("url").isNotNull())
            .join(names, "district_id", "left")
            .select("capture_id", "card_no", "url", "card_id", "district_id", "district_name"))


def select_districts(pages: DataFrame, districts: DataFrame, ids: list[int] | None) -> DataFrame:
    """Distinct search-page captures of the requested district ids.

    Ids the dimension lacks are ignored; no list or an empty list keeps every
    known district.  The filter is pushed into the Parquet scan.
    """
    chosen = restrict_ids(districts, ids).select("district_id")
    wanted = pages
    if ids:
        wanted = wanted.filter(F.col("district_id").isin([int(i) for i in ids]))
    return (wanted.select("capture_id", "district_id", "page", "fetched_on")
            .join(F.broadcast(chosen) if ids else district_names(districts).select("district_id"),
                  "district_id", "left_semi")
            .dropDuplicates(["capture_id"])
            .select("capture_id", "district_id", "page", "fetched_on"))


def latest_page_captures(parsed: DataFrame) -> DataFrame:
    """The capture used for each (crawl, page): latest fetch, ties to the larger id."""
    order = F.struct("fetched_at", "capture_id")
    payload = F.struct(*[c for c in parsed.columns if c not in ("crawl_id", "page")])
    return (parsed.groupBy("crawl_id", "page")
            .agg(F.max_by(payload, order).alias("c"))
            .select("crawl_id", "page", "c.*"))


def page_table(pages: DataFrame, districts: DataFrame, max_pages: int = config.MAX_PAGES,
               district_ids: list[int] | None = None) -> DataFrame:
    """The capture used for every (crawl, page) of pages 1..max_pages, parsed.

    Only crawls of known (and, if given, requested) districts count.  Each
    page is parsed once; the result holds the card arrays, the number of
    cards with a link and the fetch status, and no HTML.
    """
    names = district_names(restrict_ids(districts, district_ids))
    scoped = (spread_for_parsing(pages).filter(F.col("page").between(1, max_pages))
              .join(names, "district_id"))
    return latest_page_captures(parse_search_pages(scoped))


def kept_pages(table: DataFrame) -> DataFrame:
    """Pages of each crawl before its first failed, missing or card-less page.

    A page is good when its capture is status 200 with no error, a body and at
    least one card with a link.  The kept pages are the unbroken run of good
    pages from page 1: with good pages numbered in page order, page p is kept
    exactly when its number is p.  Each window is one crawl, at most
    ``max_pages`` rows.
    """
    good = table.filter(fetched_ok(html="html_present") & (F.col("url_cards") > 0))
    numbered = good.withColumn(
        "n", F.row_number().over(Window.partitionBy("crawl_id").orderBy("page")))
    return numbered.filter(F.col("n") == F.col("page")).drop("n")


def pagination_cutoff(pages: DataFrame, districts: DataFrame, max_pages: int = config.MAX_PAGES,
                      district_ids: list[int] | None = None) -> DataFrame:
    """Kept pages of every crawl, one row each with its capture and card count."""
    kept = kept_pages(page_table(pages, districts, max_pages, district_ids))
    return kept.select("crawl_id", "page", "district_id", "district", "capture_id", "fetched_on",
                       F.col("url_cards").cast("int").alias("cards"))


def crawl_stats_of(table: DataFrame, max_pages: int = config.MAX_PAGES,
                   crawls: DataFrame | None = None) -> DataFrame:
    """Per crawl, per district and overall: kept pages, cards and why a crawl stopped.

    ``crawls`` lists the crawls to report; without it those of ``table`` count.
    """
    kept = kept_pages(table)
    crawls = (table if crawls is None else crawls).select("crawl_id", "district_id").dropDuplicates(["crawl_id"])
    per_crawl = (crawls.join(kept.groupBy("crawl_id").agg(
        F.count("*").alias("pages"), F.sum("url_cards").alias("cards")), "crawl_id", "left")
        .select("crawl_id", "district_id",
                F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")))
    stop_page = table.select(
        F.col("crawl_id").alias("stop_crawl"), F.col("page").alias("stop_page"),
        F.when((F.col("status") == 200) & F.col("error").isNull() & F.col("html_present")
               & (F.col("url_cards") == 0), "empty").otherwise("failed").alias("stop_kind"))
    with_stop = per_crawl.join(
        stop_page, (F.col("crawl_id") == F.col("stop_crawl"))
        & (F.col("stop_page") == F.col("pages") + 1), "left")
    reason = (F.when(F.col("pages") >= max_pages, "max_pages")
              .when(F.col("stop_kind").isNull(), "missing")
              .otherwise(F.col("stop_kind")))
    rows = with_stop.select("district_id", "crawl_id", "pages", "cards",
                            reason.alias("stop_reason"))
    rows = rows.withColumn("failed_crawls",
                           F.when(F.col("stop_reason") == "failed", 1).otherwise(0).cast("bigint"))
    rolled = (rows.rollup("district_id", "crawl_id")
              .agg(F.sum("pages").alias("pages"), F.sum("cards").alias("cards"),
                   F.sum("failed_crawls").alias("failed_crawls"),
                   F.first("stop_reason").alias("stop_reason"),
                   F.grouping_id().alias("g")))
    return rolled.select(
        "district_id", "crawl_id",
        F.col("pages").cast("bigint"), F.col("cards").cast("bigint"),
        F.col("failed_crawls").cast("bigint"),
        F.when(F.col("g") == 0, F.col("stop_reason")).alias("stop_reason"))


def crawl_stats(pages: DataFrame, districts: DataFrame, max_pages: int = config.MAX_PAGES,
                district_ids: list[int] | None = None) -> DataFrame:
    """Crawl statistics straight from a search-page archive.

    Only counts are needed, so the card arrays are dropped, and the small
    per-page table is stored once for the three branches that read it.  A crawl
    counts even if all its archived pages lie beyond ``max_pages``.
    """
    table = stored(page_table(pages, districts, max_pages, district_ids).drop("cards"), "crawl_pages")
    known = district_names(restrict_ids(districts, district_ids))
    return crawl_stats_of(table, max_pages, pages.join(known, "district_id", "left_semi"))


def listing_rows(kept: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Listing rows of the kept pages: one per card with a link, fields parsed.

    ``carry`` names page columns copied onto every row.
    """
    exploded = kept.select(
        "capture_id", "district_id", "district", "fetched_on", *carry,
        F.posexplode("cards").alias("card_no", "card"))
    cards = exploded.select("capture_id", F.col("card_no").cast("int"), "district_id",
                            "district", "fetched_on", *carry, *_card_columns()
                            ).filter(F.col("url").isNotNull())
    foot = footer.split_footer(F.col("footer_text"))
    with_foot = cards.withColumn("foot", foot)
    posted = dates.resolve_posted_date(F.col("foot.posted_date_raw"), F.col("fetched_on"))
    return with_foot.withColumn("posted", posted).select(
        "title", "url",
        F.col("price_text").alias("price_raw"),
        prices.price_value(F.col("price_text")).alias("price_value"),
        prices.price_currency(F.col("price_text")).alias("price_currency"),
        F.col("foot.location_text").alias("location_text"),
        F.col("foot.posted_date_raw").alias("posted_date_raw"),
        F.col("posted.posted_date").alias("posted_date"),
        F.col("posted.time_raw").alias("time_raw"),
        "card_id", "district_id",
        F.col("district").alias("district_name"),
        "district", "capture_id", "card_no", "fetched_on", *carry,
    )


def build_listing_rows(pages: DataFrame, districts: DataFrame, max_pages: int = config.MAX_PAGES,
                       district_ids: list[int] | None = None) -> DataFrame:
    """Raw listing rows from a search-page archive, one per linked card of a kept page."""
    return listing_rows(kept_pages(page_table(pages, districts, max_pages, district_ids)))


def page_plan(districts: DataFrame, district_ids: list[int] | None = None,
              max_pages: int = config.MAX_PAGES, base_url: str = config.BASE_URL,
              category_path: str = config.CATEGORY_PATH) -> DataFrame:
    """The search pages a crawl should request: chosen districts times pages 1..max_pages."""
    chosen = restrict_ids(districts, district_ids)
    prefix = base_url.rstrip("/") + "/" + category_path
    return (chosen.select("district_id", "district",
                          F.explode(F.sequence(F.lit(1), F.lit(int(max_pages)))).alias("page"))
            .select("district_id", "district", F.col("page").cast("int"),
                    F.concat(F.lit(prefix + "?search[district_id]="),
                             F.col("district_id").cast("string"),
                             F.lit("&currency=UZS&page="), F.col("page").cast("string")
                             ).alias("url")))
