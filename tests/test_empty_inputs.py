"""Jobs that write their results also run when there is nothing to write."""

from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators import cards
from rentlens.plans import inputs, listing_jobs, report_jobs
from rentlens.sources import tables
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_listings_of_an_empty_archive(spark, tmp_path):
    tables.districts(spark, data_dir("sf0.001")).write.parquet(f"{tmp_path}/districts.parquet")
    spark.createDataFrame([], schemas.SEARCH_PAGES).write.parquet(f"{tmp_path}/search_pages.parquet")
    built = listing_jobs.run_build_listings(spark, str(tmp_path), f"{tmp_path}/out")
    assert built.rows.columns == listing_jobs.RAW_OUTPUT_COLUMNS and built.rows.count() == 0


def test_stored_crawl_statistics_cover_crawls_with_late_pages_only(spark, tmp_path):
    path = data_dir("sf0.001")
    pages = tables.search_pages(spark, path)
    late = pages.limit(1).withColumns({"page": F.lit(99), "district_id": F.lit(41), "crawl_id": F.lit(-1).cast("long"),
                                       "capture_id": F.lit(-1).cast("long")})
    tables.districts(spark, path).write.parquet(f"{tmp_path}/districts.parquet")
    pages.unionByName(late).write.parquet(f"{tmp_path}/search_pages.parquet")
    stats = listing_jobs.run_build_listings(spark, str(tmp_path), f"{tmp_path}/out").stats
    assert stats.filter("crawl_id = -1").count() == 1
    assert_same_rows(rows_of(stats), rows_of(cards.crawl_stats(tables.search_pages(spark, str(tmp_path)), tables.districts(spark, path))))


def test_price_report_without_amounts(spark, tmp_path):
    path = data_dir("sf0.001")
    cleaned = inputs.cleaned(spark, path).withColumn("price_value", F.lit(None).cast("double"))
    report = report_jobs.run_price_report(cleaned, tables.card_details(spark, path), tables.districts(spark, path), str(tmp_path / "out"))
    assert report.means.count() == 0 and report.condition_ranking.count() == 0
