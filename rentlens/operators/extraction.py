"""How many fetched pages still yield each field, to notice a changed page layout early."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.prices import card_id_from_url
from rentlens.operators.captures import distinct_captures

CARD_FIELDS = ("title", "url", "card_id", "price_text", "footer_text")
AD_FIELDS = ("number_rooms", "area", "furniture", "condition", "date")


def _filled(value: Column) -> Column:
    return F.coalesce(value.cast("string") != "", F.lit(False))


def _shares(kind: str, pages: DataFrame, has: dict[str, Column]) -> DataFrame:
    """One row per day and field; each page is looked at once for all fields."""
    days = pages.groupBy("fetched_on").agg(
        F.count(F.lit(1)).alias("pages"), *[F.count_if(found).alias(f"has_{name}") for name, found in has.items()])
    fields = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"has_{name}").alias("found")) for name in has]))
    return days.select("fetched_on", "pages", fields.alias("f")).select(
        F.lit(kind).alias("kind"), "fetched_on", "f.field", "pages", "f.found", (F.col("f.found") / F.col("pages")).alias("share"))


def extraction_health(search: DataFrame, ads: DataFrame) -> DataFrame:
    """``kind, fetched_on, field, pages, found, share`` over the usable pages of both archives.

    ``search`` holds parsed search pages (``parse_search_pages``), ``ads`` parsed ad pages.
    A search page has a field if one of its cards has it.  Stored repeats count once.
    """
    usable = distinct_captures(search.filter((F.col("status") == 200) & F.col("html_present")))

    def some_card(name: str) -> Column:
        def value(card: Column) -> Column:
            return card_id_from_url(card["url"]) if name == "card_id" else card[name]
        return F.coalesce(F.exists("cards", lambda card: _filled(value(card))), F.lit(False))

    return reduce(DataFrame.unionByName, (
        _shares("search", usable, {name: some_card(name) for name in CARD_FIELDS}),
        _shares("ad", distinct_captures(ads.filter("parsed")), {name: _filled(F.col(name)) for name in AD_FIELDS})))
