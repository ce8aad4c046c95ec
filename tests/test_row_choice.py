"""Rows chosen by their address, without moving the pages."""

import os

import pytest
from pyspark.sql import functions as F

from rentlens.operators import captures
from rentlens.plans import detail_jobs, listing_jobs
from rentlens.sources.row_choice import address, rows_at
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """A data folder whose tables are stored as several files, so that pages needn't be spread before parsing."""
    folder = str(tmp_path_factory.mktemp("archive"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("districts", "search_pages", "ad_pages", "raw_listings", "card_details"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(6).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("bitmaps_at_once", [1, 100])
def test_rows_at_returns_exactly_the_chosen_rows(spark, tmp_path, bitmaps_at_once):
    path = str(tmp_path / "two files, one long")
    spark.range(90_000).select("id", F.lit("x").alias("html")).repartitionByRange(2, "id").write.parquet(path)
    table = spark.read.parquet(path)
    wanted = (F.col("id") % 7 == 3) | F.col("id").isin(0, 8, 32767, 32768, 44999, 45000, 89999)
    chosen = table.filter(wanted).select(address().alias("at"))
    found = rows_at(table, chosen, bitmaps_at_once)
    assert found.columns == ["id", "html"]
    assert sorted(r.id for r in found.collect()) == [r.id for r in table.filter(wanted).orderBy("id").collect()]
    assert rows_at(table, chosen.limit(0)).count() == 0


def _exchanges_with_pages(df) -> list[str]:
    """Those parts of the plan that shuffle a column ``html`` or gather it in an aggregate."""
    blocks = plan_text(df).split("\n\n")
    return [b for b in blocks if ") Exchange" in b.strip().split("\n")[0] and "html#" in b or "first(html#" in b]


def test_no_shuffle_carries_html(spark, archive):
    # No join is broadcast for its estimated size, and each small file is a task of its own.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": "134217728"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pages = spark.read.parquet(f"{archive}/ad_pages.parquet")
        for df in (listing_jobs.scan_pages(spark, archive), detail_jobs.attach_pages(spark, archive),
                   captures.parse_ad_pages(pages, urls=pages)):
            assert "Exchange" in plan_text(df)
            assert _exchanges_with_pages(df) == []
        assert _exchanges_with_pages(pages.dropDuplicates(["capture_id"])) and _exchanges_with_pages(pages.repartition(3))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
