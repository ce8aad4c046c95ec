"""Ad-page captures: parsed attributes, posting dates, outcomes, latest capture per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens import config
from rentlens.functions import dates, prices
from rentlens.functions.html import ad_fields_of, spread_for_parsing
from rentlens.functions.text import ustrip
from rentlens.session import stored
from rentlens.sources.row_choice import address, rows_at

OUTCOME_OK = "ok"


def _last_value(lines: F.Column, prefix: str) -> F.Column:
    """Value of the last line starting with ``prefix``: text after its last ':', stripped."""
    matching = F.filter(lines, lambda line: line.startswith(prefix))
    last = F.try_element_at(matching, F.lit(-1))
    return ustrip(F.substring_index(last, ":", -1))


def latest_pages(archive: DataFrame, urls: DataFrame) -> DataFrame:
    """The latest capture of each URL in ``urls`` that ``archive`` has, one row each.

    They are chosen from the narrow columns, and their HTML is read in place.  An
    archive that is not a plain Parquet scan is stored as one first.
    """
    if not archive.inputFiles():
        archive = stored(archive, "pages")
    chosen = (archive.select("url", F.struct("fetched_at", "capture_id").alias("order"), address().alias("at"))
              .join(urls.select("url").distinct(), "url", "left_semi")
              .groupBy("url").agg(F.max_by("at", "order").alias("at")))
    return rows_at(archive, chosen)


def parse_ad_pages(pages: DataFrame, today_word: str = config.TODAY_WORD,
                   yesterday_word: str = config.YESTERDAY_WORD, urls: DataFrame | None = None) -> DataFrame:
    """One row per stored capture with attributes, date and outcome; HTML dropped.

    Only usable captures (status 200 with a body) are parsed; with ``urls``,
    only the latest capture of each of these URLs is looked at.  The value rules
    run as column expressions on the parameter lines the parser returns.
    """
    spread = spread_for_parsing(pages, None if urls is None else latest_pages(pages, urls))
    usable = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    parsed = (spread.withColumn("parsed", usable)
              .withColumn("f", ad_fields_of(F.when(usable, F.col("html")))).drop("html"))
    lines = F.col("f.lines")
    rooms = _last_value(lines, config.ROOMS_PREFIX)
    furniture = _last_value(lines, config.FURNITURE_PREFIX)
    when_date = dates.resolve_detail_date(F.col("f.date_text"), F.col("fetched_on"),
                                          today_word=today_word, yesterday_word=yesterday_word)
    out = parsed.select(
        "capture_id", "url", "status", "error", "fetched_at", "fetched_on",
        "parsed", F.col("f.has_parameters").alias("has_parameters"),
        prices.card_id_from_url(F.col("url")).alias("card_id"),
        F.when(rooms.rlike(r"^[+-]?[0-9]+$"), rooms.try_cast("int")).alias("number_rooms"),
        _last_value(lines, config.AREA_PREFIX).alias("area"),
        F.when(furniture.isNull(), F.lit(None).cast("int"))
         .when(F.lower(furniture) == config.FURNITURE_YES, 1).otherwise(0).alias("furniture"),
        _last_value(lines, config.CONDITION_PREFIX).alias("condition"),
        ustrip(F.col("f.date_text")).alias("date_text"),
        when_date["date"].alias("date"),
        (when_date["parse_ok"] & F.coalesce("f.readable", F.lit(True))).alias("parse_ok"),
    )
    return out.withColumn("outcome", outcome(F.col("status"), F.col("error"),
                                             F.col("parsed"), F.col("parse_ok")))


def outcome(status: F.Column, error: F.Column, parsed: F.Column, parse_ok: F.Column) -> F.Column:
    """'http_error', 'fetch_error', 'parse_error' or 'ok' for one capture.

    A page that the parser gives up on, or whose posting date has an unknown
    form, is a 'parse_error', so its ad stays pending.  A status-200 page without a parameters block is 'ok' with NULL attributes.
    ``parsed`` is false exactly when the body is missing.
    """
    return (F.when(status.isNotNull() & (status != 200), "http_error")
            .when(status.isNull() | error.isNotNull() | ~parsed, "fetch_error")
            .when(~parse_ok, "parse_error")
            .otherwise(OUTCOME_OK))


def distinct_captures(parsed: DataFrame) -> DataFrame:
    """Stored repeats of a capture removed (they are identical rows)."""
    return parsed.dropDuplicates(["capture_id"])


def latest_capture_per_url(parsed: DataFrame, with_count: bool = False) -> DataFrame:
    """The current capture of each URL: latest ``fetched_at``, ties to the larger id.

    One aggregation over the small parsed rows; ``max_by`` combines map-side,
    so an ad captured many times costs one partial row per task.
    """
    payload = F.struct(*[c for c in parsed.columns if c != "url"])
    aggs = [F.max_by(payload, F.struct("fetched_at", "capture_id")).alias("c")]
    if with_count:
        aggs.append(F.count_distinct("capture_id").alias("captures"))
    out = parsed.groupBy("url").agg(*aggs)
    cols = ["url", "c.*"] + (["captures"] if with_count else [])
    return out.select(*cols)
