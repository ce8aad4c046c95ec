"""Catalogue, refreshed details, layout health, peers and run reports against plain loops."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from rentlens.functions import prices
from rentlens.operators import cards, catalogue
from rentlens.plans import detail_jobs, history_jobs, inputs, report_jobs
from rentlens.sources import tables
from tests.conftest import data_dir

pytestmark = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def test_catalogue_has_the_latest_value_of_each_field(spark, folder):
    path = data_dir(folder)
    names = {r.district_id: r.district for r in tables.districts(spark, path).collect()}
    price = prices.price_fields(F.col("price_text"))
    shown = cards.explode_cards(tables.search_pages(spark, path)).withColumn("price", price).filter("card_id is not null").collect()
    expected = {}
    for r in sorted(shown, key=lambda r: (r.fetched_at, r.capture_id, r.card_no)):
        if r.district_id in names:
            ad = expected.setdefault(r.card_id, {})
            ad["district"] = names[r.district_id]
            if r.title:
                ad["title"] = r.title
            if r.price.price_value is not None:
                ad["price_value"], ad["price_currency"] = r.price
    pages = inputs.parsed_ads(spark, path).filter("parsed").withColumn("area", prices.area_value(F.col("area"))).collect()
    for r in sorted(pages, key=lambda r: (r.fetched_at, r.capture_id)):
        for c in ("area", "number_rooms", "furniture", "condition"):
            if r.card_id in expected and r[c] not in (None, ""):
                expected[r.card_id][c] = r[c]
    found = {r.card_id: r for r in history_jobs.ad_catalogue(spark, path).collect()}
    assert found.keys() == expected.keys() and found
    for ad, values in expected.items():
        for c in ("district", "title", "price_value", "price_currency", "area", "number_rooms", "furniture", "condition"):
            assert found[ad][c] == values.get(c), (ad, c)


def test_refreshed_details_take_the_latest_usable_page(spark, folder):
    path, fields = data_dir(folder), ("area", "number_rooms", "furniture", "condition", "date")
    captures, stored = inputs.parsed_ads(spark, path), tables.card_details(spark, path)
    usable = [r for r in captures.collect() if r.outcome == "ok" and r.has_parameters]
    latest = {r.card_id: r for r in sorted(usable, key=lambda r: (r.fetched_at, r.capture_id))}
    expected = []
    for row in stored.collect():
        page = latest.get(row.card_id) if row.card_id is not None else None
        new = row.asDict() | {c: page[c] for c in fields if page and page[c] not in (None, "")}
        expected.append((*new.values(), any(new[c] != row[c] for c in fields)))
    refreshed = detail_jobs.refresh_details(spark, path)
    assert sorted(map(repr, map(tuple, refreshed.collect()))) == sorted(map(repr, expected))
    assert catalogue.refresh_details(refreshed, captures).filter("changed").count() == 0


def test_share_of_pages_with_each_field(spark, folder):
    path = data_dir(folder)
    found = {(r.kind, r.fetched_on, r.field): (r.pages, r.found) for r in history_jobs.extraction_health(spark, path).collect()}
    days, having = {}, {}
    for kind, table in (("search", tables.search_pages), ("ad", tables.ad_pages)):
        for r in table(spark, path).filter("status = 200 and html is not null").select("fetched_on", "capture_id").distinct().collect():
            days[kind, r.fetched_on] = days.get((kind, r.fetched_on), 0) + 1
    seen = [("search", r) for r in cards.explode_cards(tables.search_pages(spark, path)).collect()]
    seen += [("ad", r) for r in inputs.parsed_ads(spark, path).filter("parsed").collect()]
    fields = {"search": ("title", "url", "card_id", "price_text", "footer_text"),
              "ad": ("number_rooms", "area", "furniture", "condition", "date")}
    for kind, r in seen:
        for c in fields[kind]:
            if r[c] not in (None, ""):
                having.setdefault((kind, r.fetched_on, c), set()).add(r.capture_id)
    assert found == {(k, d, c): (n, len(having.get((k, d, c), ()))) for (k, d), n in days.items() for c in fields[k]}


def test_ratio_to_the_median_of_peers(spark, folder):
    path = data_dir(folder)
    rows = report_jobs.priced_listings(spark, path).select("district", "card_id", "number_rooms", "condition", "price_per_sq_meter")
    offers = {tuple(r) for r in rows.collect() if r.card_id is not None and r.price_per_sq_meter < float("inf")}
    peers = {}
    for district, _, rooms, condition, rent in offers:
        peers.setdefault((district, rooms, condition), []).append(rent)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in history_jobs.rent_vs_peers(spark, path).collect()}
    assert found.keys() == offers and found
    for (district, ad, rooms, condition, rent), (n, middle, ratio) in found.items():
        group = peers[district, rooms, condition]
        assert (n, middle, ratio) == (len(group), pytest.approx(median(group)), pytest.approx(rent / median(group)))


def test_run_report_adds_up(spark, folder):
    path = data_dir(folder)
    rows = {r.district: r.asDict() for r in detail_jobs.collection_run_report(spark, path).collect()}
    total = rows.pop(None)
    slugs = {r[0] for t in (tables.districts, tables.card_details) for r in t(spark, path).select("district").collect()}
    assert rows.keys() == slugs
    for r in [*rows.values(), total]:
        assert r["raw_rows"] == r["rows_removed"] + r["cleaned_rows"]
        assert r["cleaned_rows"] == r["skipped"] + r["successful"] + r["failed"]
        assert r["final_rows"] == r["previous_rows"] + r["successful"]
    assert all(total[c] == sum(r[c] for r in rows.values()) for c in total if c != "district")
    crawls = tables.search_pages(spark, path).join(tables.districts(spark, path), "district_id").select("crawl_id").distinct().count()
    assert total["crawls"] == crawls and total["final_rows"] == detail_jobs.pages_to_details(spark, path).count()
