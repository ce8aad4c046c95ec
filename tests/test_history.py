"""Price periods, ad lifetimes and the rent index against plain loops over the same rows."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators import ad_history, cards, rent_index
from rentlens.plans import history_jobs, inputs
from rentlens.sources import tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_periods_equal_a_loop(spark, folder):
    path = data_dir(folder)
    shown = cards.explode_cards(tables.search_pages(spark, path))
    from rentlens.functions import prices
    amount = shown.withColumn("p", prices.price_fields(F.col("price_text"))).withColumn(
        "uzs", prices.price_uzs(F.col("p.price_value"), F.col("p.price_currency")))
    days = {}
    for r in sorted(amount.filter("uzs is not null and card_id is not null").collect(),
                    key=lambda r: (r.fetched_at, r.capture_id, r.card_no)):
        days.setdefault(r.card_id, {})[r.fetched_on] = (r.uzs, r.price_text)
    expected = set()
    for ad, seen in days.items():
        periods = []
        for day in sorted(seen):
            if periods and periods[-1][0] == seen[day][0]:
                periods[-1][3:] = [day, periods[-1][4] + 1]
            else:
                periods.append([*seen[day], day, day, 1])
        before = None
        for n, period in enumerate(periods, 1):
            expected.add((ad, n, *period, before))
            before = period[0]
    found = history_jobs.price_history(spark, path)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert [t for _, t in found.dtypes] == ["string", "int", "double", "string", "date", "date", "bigint", "double"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifetimes_equal_a_loop(spark, folder):
    path = data_dir(folder)
    seen, gone = {}, {}
    for r in cards.explode_cards(tables.search_pages(spark, path)).filter("card_id is not null").collect():
        seen.setdefault(r.card_id, {})["search", r.capture_id] = r.fetched_at
    for r in inputs.parsed_ads(spark, path).filter("card_id is not null").collect():
        fine = r.status == 200 and r.error is None
        if fine and r.has_parameters:
            seen.setdefault(r.card_id, {})["ad", r.capture_id] = r.fetched_at
        elif r.status in (404, 410) or fine and r.has_parameters is False:
            gone.setdefault(r.card_id, []).append(r.fetched_at)
    expected = {}
    for ad, times in seen.items():
        first, last = min(times.values()), max(times.values())
        end = min((t for t in gone.get(ad, []) if t > last), default=None)
        expected[ad] = (first, last, end, len(times), ((end or last).date() - first.date()).days)
    found = history_jobs.ad_lifecycle(spark, path)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert any(r[2] for r in expected.values()) and dict(found.dtypes)["days_online"] == "int"


def test_a_late_report_of_an_ad_seen_again_does_not_count(spark):
    day = [datetime(2026, 3, d) for d in range(1, 9)]
    shown = spark.createDataFrame([(1, "a", day[0]), (1, "a", day[0]), (2, "a", day[4])], "capture_id long, card_id string, fetched_at timestamp_ntz")
    pages = spark.createDataFrame(
        [(1, "a", day[2], 404, None, None), (2, "a", day[7], 410, None, None), (3, "a", day[6], 200, None, False),
         (4, "a", day[5], 500, None, None), (5, "a", day[5], 200, "cut", False), (6, "b", day[5], 404, None, None)],
        "capture_id long, card_id string, fetched_at timestamp_ntz, status int, error string, has_parameters boolean")
    assert [tuple(r) for r in ad_history.ad_lifecycle(shown, pages).collect()] == [("a", day[0], day[4], day[6], 2, 6)]


def _offers(spark, rows):
    return spark.createDataFrame([(d, str(i), c, m, float(p)) for i, (m, d, c, p) in enumerate(rows)],
                                 "district string, card_id string, condition string, date date, price_per_sq_meter double")


def _index(offers):
    return {r.month.month: r.rent_index for r in rent_index.rent_index(offers).collect()}


def test_index_equals_least_squares_and_ignores_the_mix(spark):
    rng = np.random.default_rng(5)
    rows = [(date(2026, 1, 1) + timedelta(int(rng.integers(0, 200))), f"d{rng.integers(4)}", f"c{rng.integers(9)}",
             np.exp(rng.normal(3, 0.4))) for _ in range(400)]
    months = sorted({r[0].month for r in rows})
    names = [*months, *sorted({r[1] for r in rows}), *sorted({r[2] for r in rows})]
    design = np.array([[n in (r[0].month, r[1], r[2]) for n in names] for r in rows], float)
    effects = np.linalg.lstsq(design, np.log([r[3] for r in rows]), rcond=None)[0]
    found = _index(_offers(spark, rows))
    assert found == pytest.approx({m: 100 * np.exp(effects[i] - effects[0]) for i, m in enumerate(months)})
    raised = [(m, d, c, p * (7 if d == "d1" else 1) * (0.2 if c == "c3" else 1)) for m, d, c, p in rows]
    assert _index(_offers(spark, raised)) == pytest.approx(found)


def test_months_without_a_common_flat_are_left_open(spark):
    rows = [(date(2026, 1, 5), "a", "x", 10), (date(2026, 2, 5), "a", "x", 20), (date(2026, 3, 5), "b", "y", 30),
            (date(2026, 4, 5), "b", "y", 60), (date(2026, 6, 5), "a", "z", 5)]
    found = _index(_offers(spark, rows))
    assert found == {1: pytest.approx(100), 2: pytest.approx(200), 3: None, 4: None, 6: None}
    assert rent_index.rent_index(_offers(spark, rows).limit(0)).collect() == []


def test_index_of_the_tables(spark):
    found = history_jobs.rent_index(spark, data_dir("sf0.01"))
    rows = sorted(found.collect())
    assert rows[0].rent_index == pytest.approx(100) and all(r.offers > 0 for r in rows)
    priced = inputs.priced(spark, data_dir("sf0.01")).filter("card_id is not null and date is not null")
    assert sum(r.offers for r in rows) == priced.select("district", "card_id", "condition", "date", "price_per_sq_meter").distinct().count()
