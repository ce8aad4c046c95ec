"""Physical plans: where Python runs, what the scans read, which filters reach them."""

import contextlib
import io

from rentlens.plans import inputs, listing_jobs, report_jobs
from rentlens.operators import cleaning
from rentlens.sources import tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_and_reports_stay_in_the_jvm(spark):
    path = data_dir("sf0.01")
    for df in [cleaning.clean_listings(tables.raw_listings(spark, path)),
               report_jobs.avg_by_district_condition(spark, path),
               report_jobs.priced_listings(spark, path),
               report_jobs.district_ranking(spark, path)]:
        text = plan_text(df)
        assert "EvalPython" not in text, text


def test_cards_parse_each_page_once(spark):
    text = plan_text(listing_jobs.explode_cards(spark, data_dir("sf0.01")))
    assert text.count("ArrowEvalPython (") == 1


def test_report_scans_read_only_needed_columns(spark):
    text = plan_text(report_jobs.avg_by_district_condition(spark, data_dir("sf0.01")))
    listing_schema = [line for line in text.splitlines()
                      if line.startswith("ReadSchema") and "price_value" in line]
    assert listing_schema and all("title" not in s and "location_text" not in s
                                  for s in listing_schema)
    assert "IsNotNull(price_value)" in text


def test_district_filter_reaches_the_scan(spark):
    text = plan_text(listing_jobs.select_districts(spark, data_dir("sf0.01")))
    assert "In(district_id" in text or "district_id IN" in text


def test_reports_use_reduced_join_sides(spark):
    # Both sides of the priced join are aggregated before they meet.
    text = plan_text(inputs.pairs(spark, data_dir("sf0.01"), ("condition",)))
    assert text.count("HashAggregate") >= 4


def test_cleaning_counts_keys_without_sorting_rows(spark):
    text = plan_text(cleaning.clean_listings(tables.raw_listings(spark, data_dir("sf0.01"))))
    assert "HashAggregate" in text and "SortAggregate" not in text
