"""District-partitioned writes and single-district jobs."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import cards
from rentlens.plans import listing_jobs
from rentlens.sources import tables, writers
from tests.conftest import data_dir


def _rows(spark, district, n, tag):
    return spark.createDataFrame(
        [(f"{tag}{i}", "u", None, float(i), "сум", None, None, None, None, f"id{i}", 1, district, district)
         for i in range(n)], schemas.LISTINGS)


def test_write_replaces_only_written_districts(spark):
    out = tempfile.mkdtemp(prefix="run-writers-") + "/t"
    first = _rows(spark, "a", 3, "x").unionByName(_rows(spark, "b", 2, "x"))
    writers.write_by_district(first, out)
    writers.write_by_district(_rows(spark, "a", 1, "y"), out)
    back = writers.read_partitioned(spark, out, schemas.LISTINGS)
    assert Counter((r.district, r.title) for r in back.collect()) == Counter(
        {("a", "y0"): 1, ("b", "x0"): 1, ("b", "x1"): 1})
    # A district written with no rows loses its old rows; repeating a write changes nothing.
    writers.write_by_district(_rows(spark, "a", 0, "z"), out, clear=["b"])
    writers.write_by_district(_rows(spark, "a", 0, "z"), out, clear=["b"])
    back = writers.read_partitioned(spark, out, schemas.LISTINGS)
    assert Counter((r.district, r.title) for r in back.collect()) == Counter({("a", "y0"): 1})


def test_csv_files_keep_every_row_and_quote(spark):
    out = tempfile.mkdtemp(prefix="run-writers-") + "/t"
    rows = _rows(spark, "a", 3, 'say "x", ')
    writers.write_by_district(rows, out, fmt="csv")
    writers.append_by_district(_rows(spark, "b", 1, "y"), out, fmt="csv")
    back = writers.read_partitioned(spark, out, schemas.LISTINGS, fmt="csv")
    assert sorted(r.title for r in back.collect()) == ['say "x", 0', 'say "x", 1', 'say "x", 2', "y0"]
    assert spark.read.text(f"{out}/district=a").filter(F.col("value").startswith("title,url")).count() >= 1


def test_clean_one_district_without_rows(spark):
    out = tempfile.mkdtemp(prefix="run-clean-") + "/t"
    raw = tables.raw_listings(spark, data_dir("sf0.01"))
    run = listing_jobs.run_clean_listings(raw, out, district="no-such-district")
    assert run.rows.count() == 0


def test_clean_one_district_leaves_others(spark):
    out = tempfile.mkdtemp(prefix="run-clean-") + "/t"
    raw = tables.raw_listings(spark, data_dir("sf0.01"))
    listing_jobs.run_clean_listings(raw, out)
    before = writers.read_partitioned(spark, out, schemas.LISTINGS).collect()
    others = Counter(r for r in before if r.district != "oldtown")
    one = listing_jobs.run_clean_listings(raw, out, district="oldtown")
    after = writers.read_partitioned(spark, out, schemas.LISTINGS)
    assert Counter(after.filter(F.col("district") != "oldtown").collect()) == others
    assert Counter(one.rows.collect()) == Counter(r for r in before if r.district == "oldtown")


def test_select_districts_keeps_known_requested_ids(spark):
    path = data_dir("sf0.01")
    pages = tables.search_pages(spark, path)
    districts = tables.districts(spark, path)
    got = {r.district_id for r in cards.select_districts(pages, districts, [36, 99]).collect()}
    assert got == {36}
    every = cards.select_districts(pages, districts, []).count()
    assert every == pages.filter(F.col("district_id").isin(
        [r.district_id for r in districts.collect()])).select("capture_id").distinct().count()
