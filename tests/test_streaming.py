"""Streaming jobs: the result after consuming everything equals the batch job,
also when the stream stops midway and resumes, with late, out-of-order and
repeated files."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from rentlens import schemas
from rentlens.plans import inputs, listing_jobs
from rentlens.operators import details, reports, pricing
from rentlens.sources import tables
from rentlens.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows


def _split(src: str, folder: str, parts: int, order: str | None = None) -> list[str]:
    """Write a table's rows as ``parts`` files, optionally sorted by a column descending."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by([(order, "descending")])
    n = table.num_rows
    step = max(1, -(-n // parts))
    names = []
    for i, start in enumerate(range(0, n, step)):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(start, step), name)
        names.append(name)
    return names


def _stage(files: list[str], folder: str) -> None:
    for f in files:
        os.link(f, os.path.join(folder, os.path.basename(f)))


def _multiset(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_build_listings_resumes(spark):
    path = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-listings-")
    pool, landing = os.path.join(work, "pool"), os.path.join(work, "landing")
    os.makedirs(pool), os.makedirs(landing)
    # Newest captures first, so earlier pages of a crawl arrive late.
    files = _split(f"{path}/search_pages.parquet", pool, 6, order="fetched_at")
    files.append(files[0].replace("part-000", "part-repeat"))
    pq.write_table(pq.read_table(files[0]), files[-1])
    districts = tables.districts(spark, path)
    root = os.path.join(work, "out")
    _stage(files[:3], landing)
    jobs.stream_build_listings_to(spark, (landing, "*.parquet"), districts, root)
    _stage(files[3:], landing)
    out = jobs.stream_build_listings_to(spark, (landing, "*.parquet"), districts, root)
    cols = schemas.LISTING_COLUMNS + ["capture_id", "card_no", "fetched_on"]
    batch = listing_jobs.build_listings(spark, path)
    assert _multiset(out, cols) == _multiset(batch, cols)


def test_stream_clean_listings_resumes(spark):
    path = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-clean-")
    pool, landing = os.path.join(work, "pool"), os.path.join(work, "landing")
    os.makedirs(pool), os.makedirs(landing)
    files = _split(f"{path}/raw_listings.parquet", pool, 5, order="price_value")
    root = os.path.join(work, "out")
    _stage(files[:2], landing)
    jobs.stream_clean_listings_to(spark, (landing, "*.parquet"), root)
    _stage(files[2:], landing)
    out = jobs.stream_clean_listings_to(spark, (landing, "*.parquet"), root)
    assert _multiset(out, schemas.LISTING_COLUMNS) == _multiset(
        inputs.cleaned(spark, path), schemas.LISTING_COLUMNS)


def test_stream_price_means_resumes(spark):
    path = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-means-")
    pool, landing = os.path.join(work, "pool"), os.path.join(work, "landing")
    os.makedirs(pool), os.makedirs(landing)
    files = _split(f"{path}/card_details.parquet", pool, 4)
    cleaned = inputs.cleaned(spark, path)
    districts = tables.districts(spark, path)
    root = os.path.join(work, "out")
    _stage(files[:1], landing)
    jobs.stream_price_means_to(spark, (landing, "*.parquet"), cleaned, districts, root)
    _stage(files[1:], landing)
    out = jobs.stream_price_means_to(spark, (landing, "*.parquet"), cleaned, districts, root)
    batch = reports.avg_by_district_condition(
        pricing.weighted_pairs(cleaned, tables.card_details(spark, path), districts), districts)
    assert_same_rows(rows_of(out), rows_of(batch))


def test_stream_fetch_health_matches_counts(spark):
    path = data_dir("odd")
    sql = """
    SELECT kind, fetched_on, status_class, COUNT(DISTINCT capture_id)::BIGINT AS captures FROM (
      SELECT 'search' AS kind, capture_id, fetched_on, status FROM search_pages
      UNION ALL SELECT 'ad', capture_id, fetched_on, status FROM ad_pages)
    CROSS JOIN LATERAL (SELECT CASE WHEN status IS NULL THEN 'none'
      WHEN status BETWEEN 200 AND 299 THEN '2xx' WHEN status BETWEEN 300 AND 399 THEN '3xx'
      WHEN status BETWEEN 400 AND 499 THEN '4xx' WHEN status BETWEEN 500 AND 599 THEN '5xx'
      ELSE 'other' END AS status_class)
    GROUP BY ALL"""
    out = jobs.stream_fetch_health(spark, path)
    assert_same_rows(rows_of(out), sql_rows(duck(path), sql))


def test_incremental_details_resumes_with_late_captures(spark):
    path = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-details-")
    pool, landing = os.path.join(work, "pool"), os.path.join(work, "landing")
    os.makedirs(pool), os.makedirs(landing)
    # Newest captures first: older captures of a URL arrive after newer ones.
    files = _split(f"{path}/ad_pages.parquet", pool, 5, order="fetched_at")
    cleaned = inputs.cleaned(spark, path)
    existing = tables.card_details(spark, path)
    root = os.path.join(work, "out")
    _stage(files[:2], landing)
    jobs.incremental_details_to(spark, (landing, "*.parquet"), cleaned, existing, root)
    _stage(files[2:], landing)
    out = jobs.incremental_details_to(spark, (landing, "*.parquet"), cleaned, existing, root)
    batch = details.build_details(cleaned, existing, inputs.parsed_ads(spark, path))
    assert _multiset(out, schemas.DETAIL_COLUMNS) == _multiset(batch, schemas.DETAIL_COLUMNS)


def test_streams_over_an_empty_folder_give_empty_tables(spark):
    path = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-empty-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    src = (landing, "*.parquet")
    districts = tables.districts(spark, path)
    assert jobs.stream_build_listings_to(spark, src, districts, os.path.join(work, "a")).count() == 0
    assert jobs.stream_clean_listings_to(spark, src, os.path.join(work, "b")).count() == 0
    assert jobs.stream_price_means_to(spark, src, inputs.cleaned(spark, path), districts,
                                      os.path.join(work, "c")).count() == 0
    assert jobs.stream_fetch_health_to(spark, src, src, os.path.join(work, "d")).count() == 0
    existing = tables.card_details(spark, path)
    out = jobs.incremental_details_to(spark, src, inputs.cleaned(spark, path), existing,
                                      os.path.join(work, "e"))
    assert out.count() == existing.count()


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    path = data_dir("sf0.001")
    for name in ("districts", "search_pages", "ad_pages", "raw_listings", "card_details"):
        spark.read.parquet(f"{path}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream in (jobs.stream_clean_listings, jobs.stream_fetch_health):
        whole, parts = (sorted(map(repr, stream(spark, str(folder)).collect())) for folder in (path, tmp_path))
        assert whole and whole == parts


def _batches(root: str, checkpoint: str = "checkpoint") -> int:
    return sum(name.isdigit() for name in os.listdir(os.path.join(root, checkpoint, "commits")))


def test_small_files_share_a_batch_of_fetch_health(spark):
    path = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-batches-")
    sources = []
    for name in ("search_pages", "ad_pages"):
        os.makedirs(os.path.join(work, name))
        _split(f"{path}/{name}.parquet", os.path.join(work, name), 3)
        sources.append((os.path.join(work, name), "*.parquet"))
    whole = jobs.stream_fetch_health_to(spark, *sources, os.path.join(work, "whole"))
    assert _batches(os.path.join(work, "whole")) == 1
    single = jobs.stream_fetch_health_to(spark, *sources, os.path.join(work, "single"), batch_bytes=1)
    assert _batches(os.path.join(work, "single")) == 3
    assert whole.count() and sorted(map(repr, whole.collect())) == sorted(map(repr, single.collect()))


def test_small_files_share_a_batch_of_price_means(spark):
    path = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-batches-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _split(f"{path}/card_details.parquet", landing, 3)
    static = inputs.cleaned(spark, path), tables.districts(spark, path)
    whole, single = os.path.join(work, "whole"), os.path.join(work, "single")
    once = rows_of(jobs.stream_price_means_to(spark, (landing, "*.parquet"), *static, whole))
    assert_same_rows(rows_of(jobs.stream_price_means_to(spark, (landing, "*.parquet"), *static, single, batch_bytes=1)), once)
    assert once and (_batches(whole), _batches(single)) == (1, 3)


def test_small_files_share_a_batch_of_cleaning(spark):
    work = tempfile.mkdtemp(prefix="stream-batches-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _split(f"{data_dir('odd')}/raw_listings.parquet", landing, 3)
    whole, single = os.path.join(work, "whole"), os.path.join(work, "single")
    once = _multiset(jobs.stream_clean_listings_to(spark, (landing, "*.parquet"), whole), schemas.LISTING_COLUMNS)
    assert once == _multiset(jobs.stream_clean_listings_to(spark, (landing, "*.parquet"), single, batch_bytes=1),
                             schemas.LISTING_COLUMNS)
    for checkpoint in ("checkpoint_priced", "checkpoint_lone"):
        assert once and (_batches(whole, checkpoint), _batches(single, checkpoint)) == (1, 3)


def test_small_files_share_a_batch_of_incremental_details(spark):
    path = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-batches-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    _split(f"{path}/ad_pages.parquet", landing, 3)
    static = inputs.cleaned(spark, path), tables.card_details(spark, path)
    whole, single = os.path.join(work, "whole"), os.path.join(work, "single")
    once = _multiset(jobs.incremental_details_to(spark, (landing, "*.parquet"), *static, whole), schemas.DETAIL_COLUMNS)
    assert once == _multiset(jobs.incremental_details_to(spark, (landing, "*.parquet"), *static, single, batch_bytes=1),
                             schemas.DETAIL_COLUMNS)
    assert once and (_batches(whole), _batches(single)) == (1, 3)
