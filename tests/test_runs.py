"""Cleaning, joins and details runs: worked cases, laws and brute-force replays."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import captures, cleaning, details, pricing, skew
from rentlens.plans import detail_jobs, inputs, replay
from rentlens.sources import tables
from tests.conftest import data_dir

AD = '<div data-testid="ad-parameters-container"><p>Общая площадь: 40</p></div>'


def _listing(spark, rows):
    full = [(None, url, price_raw, price_value, None, None, None, None, None, card_id, 41,
             "riverside", district) for (district, card_id, url, price_raw, price_value) in rows]
    return spark.createDataFrame(full, schemas.LISTINGS)


def _details(spark, rows):
    return spark.createDataFrame([(cid, area, None, None, cond, None, d) for d, cid, area, cond in rows],
                                 schemas.DETAILS)


def test_cleaning_cases(spark):
    raw = _listing(spark, [
        ("riverside", "p", "u", "100 сум", 100.0), ("riverside", "p", "u", None, None),  # priced + priceless
        ("riverside", "q", "u", "1 сум", 1.0), ("riverside", "q", "u", "1 сум", 1.0),    # priced twice
        ("riverside", "r", "u", None, None), ("riverside", "r", "u", "", None),           # priceless twice
        ("riverside", None, "u", None, None), ("riverside", None, "u", None, None),       # NULL ids
        ("riverside", "s", "u", None, None), ("northgate", "s", "u", None, None),         # two districts
        ("riverside", "t", "u", "Договорная", None), ("riverside", "t", "u", "Договорная", None),
        ("riverside", "z", "u", None, None),                                              # lone priceless
    ])
    out = Counter((r.district, r.card_id, r.price_raw) for r in cleaning.clean_listings(raw).collect())
    assert out == Counter({
        ("riverside", "p", "100 сум"): 1, ("riverside", "q", "1 сум"): 2,
        ("riverside", "s", None): 1, ("northgate", "s", None): 1,
        ("riverside", "t", "Договорная"): 2, ("riverside", "z", None): 1})
    again = cleaning.clean_listings(cleaning.clean_listings(raw))
    assert Counter(again.collect()) == Counter(cleaning.clean_listings(raw).collect())


def test_join_fan_out_and_districts(spark):
    listings = _listing(spark, [("riverside", "k", "u", "1 сум", 1000.0)] * 2
                        + [("northgate", "k", "u", "1 сум", 1000.0)]
                        + [("riverside", None, "u", "1 сум", 500.0)])
    det = _details(spark, [("riverside", "k", "50", None)] * 2 + [("riverside", None, "10", None)])
    districts = spark.createDataFrame([(41, "riverside", "Riverside", 1), (40, "northgate", "Northgate", 2)],
                                      schemas.DISTRICTS)
    rows = pricing.priced_listings(listings, det, districts).collect()
    # No currency token is stored, so the amounts are converted at the fixed rate.
    assert Counter((r.district, r.card_id, r.price_per_sq_meter) for r in rows) == Counter(
        {("riverside", "k", 1000.0 * 13933 / 50): 4, ("riverside", None, 500.0 * 13933 / 10): 1})
    pairs = pricing.weighted_pairs(listings, det, districts).collect()
    assert sum(r.w for r in pairs) == 5


def test_resume_counts(spark):
    listings = _listing(spark, [("riverside", c, f"https://rent.example.test/{c}", "1 сум", 1.0)
                                for c in ["a", "b", "b", "c"]])
    done = _details(spark, [("riverside", "a", "40", None)])
    pages = spark.createDataFrame([
        (1, "https://rent.example.test/b", 200, None, AD, datetime(2025, 3, 5), date(2025, 3, 5)),
        (2, "https://rent.example.test/c", 404, None, "gone", datetime(2025, 3, 5), date(2025, 3, 5)),
    ], schemas.AD_PAGES)
    parsed = captures.parse_ad_pages(pages)
    attached = details.attach_pages(details.pending_cards(listings, done), parsed)
    stats = {r.district: r for r in details.detail_run_stats(listings, done, attached).collect()}
    r = stats["riverside"]
    assert (r.total, r.skipped, r.successful, r.failed, r.previous, r.final) == (4, 1, 2, 1, 1, 3)
    assert stats[None].final == 3
    final = details.build_details(listings, done, parsed)
    assert final.count() == 3


def test_only_latest_pages_of_pending_ads_are_parsed(spark):
    late, early = datetime(2025, 3, 6), datetime(2025, 3, 5)
    pages = spark.createDataFrame([
        (1, "pending", 200, None, AD, early, early.date()), (2, "pending", 200, None, AD, late, late.date()),
        (3, "done", 200, None, AD, late, late.date()), (4, "gone", 200, None, AD, early, early.date()),
        (5, "gone", 404, None, None, late, late.date()), (5, "gone", 404, None, None, late, late.date()),
    ], schemas.AD_PAGES)
    urls = spark.createDataFrame([("pending",), ("gone",), ("gone",), ("unknown",), (None,)], "url string")
    parsed = captures.parse_ad_pages(pages, urls=urls).collect()
    assert sorted((r.capture_id, r.outcome) for r in parsed) == [(2, "ok"), (5, "http_error")]  # one of two copies
    failures = spark.createDataFrame([("d", "a", "gone", 404, "http_error")] * 2,
                                     "district string, card_id string, url string, status int, reason string")
    assert [tuple(r) for r in details.refetch_list(failures, pages).collect()] == [("gone", 2, "http_error", late.date())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_laws_and_rerun(spark, folder):
    path = data_dir(folder)
    cleaned = inputs.cleaned(spark, path)
    existing = tables.card_details(spark, path)
    parsed = inputs.parsed_ads(spark, path)
    attached = details.attach_pages(details.pending_cards(cleaned, existing), parsed).cache()
    stats = details.detail_run_stats(cleaned, existing, attached).collect()
    for r in stats:
        assert r.total == r.skipped + r.successful + r.failed
        assert r.final == r.previous + r.successful
    total = [r for r in stats if r.district is None][0]
    assert total.failed == details.detail_failures(attached).count()
    assert total.done_ids == details.done_keys(existing).count()
    for c in ("total", "skipped", "successful", "failed", "previous", "final"):
        assert getattr(total, c) == sum(getattr(r, c) for r in stats if r.district is not None)
    final = details.build_details(cleaned, existing, parsed).cache()
    per_district = dict(final.groupBy("district").count().collect())
    for r in stats:
        if r.district is not None:
            assert per_district.get(r.district, 0) == r.final
    # A second run over its own output adds rows only for ids that are never done (NULL ids).
    second = details.build_details(cleaned, final, parsed)
    added = second.count() - final.count()
    null_ok = attached.filter(F.col("card_id").isNull() & (F.col("outcome") == "ok")).count()
    assert added == null_ok


def _latest(caps, url, day):
    seen = [c for c in caps.get(url, []) if c["fetched_on"] <= day]
    return max(seen, key=lambda c: (c["fetched_at"], c["capture_id"])) if seen else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_day_by_day_loop(spark, folder):
    path = data_dir(folder)
    cleaned = [r.asDict() for r in inputs.cleaned(spark, path).select("district", "card_id", "url").collect()]
    existing = [tuple(r) for r in tables.card_details(spark, path).select(*schemas.DETAIL_COLUMNS).collect()]
    parsed = inputs.parsed_ads(spark, path)
    caps = {}
    for r in parsed.collect():
        caps.setdefault(r.url, []).append(r.asDict())
    days = sorted({c["fetched_on"] for cs in caps.values() for c in cs})
    table = list(existing)
    for day in days:
        done = {(t[6], t[0]) for t in table if t[0] is not None}
        new = []
        for row in cleaned:
            if row["card_id"] is not None and (row["district"], row["card_id"]) in done:
                continue
            c = _latest(caps, row["url"], day)
            if c is not None and c["outcome"] == "ok":
                new.append((row["card_id"], c["area"], c["number_rooms"], c["furniture"],
                            c["condition"], c["date"], row["district"]))
        table.extend(new)
    got = replay.replay_details(inputs.cleaned(spark, path), tables.card_details(spark, path), parsed)
    assert Counter(tuple(r) for r in got.select(*schemas.DETAIL_COLUMNS).collect()) == Counter(table)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_build_details_job_matches_single_day_loop(spark, folder):
    path = data_dir(folder)
    got = detail_jobs.build_details(spark, path)
    cleaned = [r.asDict() for r in inputs.cleaned(spark, path).select("district", "card_id", "url").collect()]
    existing = [tuple(r) for r in tables.card_details(spark, path).select(*schemas.DETAIL_COLUMNS).collect()]
    caps = {}
    for r in inputs.parsed_ads(spark, path).collect():
        caps.setdefault(r.url, []).append(r.asDict())
    done = {(t[6], t[0]) for t in existing if t[0] is not None}
    last = max(c["fetched_on"] for cs in caps.values() for c in cs)
    expected = list(existing)
    for row in cleaned:
        if row["card_id"] is not None and (row["district"], row["card_id"]) in done:
            continue
        c = _latest(caps, row["url"], last)
        if c is not None and c["outcome"] == "ok":
            expected.append((row["card_id"], c["area"], c["number_rooms"], c["furniture"],
                             c["condition"], c["date"], row["district"]))
    assert Counter(tuple(r) for r in got.select(*schemas.DETAIL_COLUMNS).collect()) == Counter(expected)


def test_details_run_stores_its_reports(spark, tmp_path):
    out = str(tmp_path / "details")
    listings = _listing(spark, [("riverside", c, f"https://rent.example.test/{c}", "1 сум", 1.0) for c in "ab"])
    existing = _details(spark, [("riverside", "z", "40", None)])
    pages = spark.createDataFrame([
        (1, "https://rent.example.test/a", 200, None, AD, datetime(2025, 3, 5), date(2025, 3, 5)),
    ], schemas.AD_PAGES)
    detail_jobs.seed_details(existing, out)
    detail_jobs.run_build_details(listings, existing, pages, out)
    stats = {r.district: r for r in spark.read.parquet(f"{out}_reports/run_stats/*").collect()}
    assert (stats[None].total, stats[None].successful, stats[None].failed) == (2, 1, 1)
    failed = spark.read.parquet(f"{out}_reports/failures/*").collect()
    assert [(r.card_id, r.reason) for r in failed] == [("b", "no_capture")]


def test_full_chain_equals_its_stages(spark):
    from rentlens.operators import cards

    path = data_dir("sf0.01")
    got = detail_jobs.pages_to_details(spark, path)
    raw = cards.build_listing_rows(tables.search_pages(spark, path), tables.districts(spark, path))
    cleaned = cleaning.clean_listings(raw.select(*schemas.LISTING_COLUMNS))
    want = details.build_details(cleaned, tables.card_details(spark, path), inputs.parsed_ads(spark, path))
    assert Counter(tuple(r) for r in got.select(*schemas.DETAIL_COLUMNS).collect()) == Counter(
        tuple(r) for r in want.select(*schemas.DETAIL_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_key_split_gives_the_same_rows(spark, folder):
    path = data_dir(folder)
    cleaned = inputs.cleaned(spark, path).cache()
    det = tables.card_details(spark, path)
    districts = tables.districts(spark, path)
    plain = pricing.priced_listings(cleaned, det, districts)
    split = pricing.priced_listings(cleaned, det, districts, hot_key_rows=5)
    # The threshold is low enough that some ads take the broadcast path.
    assert skew.hot_keys(cleaned, ["district", "card_id"], 5).count() > 0
    assert Counter(plain.collect()) == Counter(split.collect())
    assert Counter(details.pending_cards(cleaned, det).collect()) == Counter(
        details.pending_cards(cleaned, det, hot_key_rows=5).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_is_idempotent_on_archives(spark, folder):
    cleaned = inputs.cleaned(spark, data_dir(folder))
    assert Counter(cleaning.clean_listings(cleaned).collect()) == Counter(cleaned.collect())


def test_results_do_not_depend_on_partition_count(spark):
    from rentlens.plans import report_jobs

    path = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                Counter(inputs.cleaned(spark, path).collect()),
                sorted((r.district, r.condition, r.rows, round(r.median_price_per_sq_meter, 6))
                       for r in report_jobs.median_by_district_condition(spark, path).collect()),
                Counter(detail_jobs.pending_cards(spark, path).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
