"""Table jobs against their reference SQL, run in DuckDB over the same tables."""

import pytest

from rentlens.plans import audit_jobs, detail_jobs, listing_jobs, reference_sql, report_jobs
from tests.conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows

CASES = [
    (listing_jobs.clean_listings, reference_sql.CLEAN_LISTINGS),
    (listing_jobs.clean_one_district, reference_sql.CLEAN_ONE_DISTRICT),
    (listing_jobs.cleaning_stats, reference_sql.CLEANING_STATS),
    (listing_jobs.page_plan, reference_sql.PAGE_PLAN),
    (listing_jobs.scan_pages, reference_sql.SCAN_PAGES),
    (listing_jobs.select_districts, reference_sql.SELECT_DISTRICTS),
    (detail_jobs.pending_cards, reference_sql.PENDING_CARDS),
    (report_jobs.normalize_currency, reference_sql.NORMALIZE_CURRENCY),
    (report_jobs.numeric_area, reference_sql.NUMERIC_AREA),
    (report_jobs.priced_listings, reference_sql.PRICED_LISTINGS),
    (report_jobs.join_details, reference_sql.JOIN_DETAILS),
    (report_jobs.avg_by_district_condition, reference_sql.AVG_BY_DISTRICT_CONDITION),
    (report_jobs.median_by_district_condition, reference_sql.MEDIAN_BY_DISTRICT_CONDITION),
    (report_jobs.avg_by_district_rooms, reference_sql.AVG_BY_DISTRICT_ROOMS),
    (report_jobs.overall_summary, reference_sql.OVERALL_SUMMARY),
    (report_jobs.monthly_price_trend, reference_sql.MONTHLY_PRICE_TREND),
    (report_jobs.district_coverage, reference_sql.DISTRICT_COVERAGE),
    (report_jobs.listing_counts, reference_sql.LISTING_COUNTS),
    (report_jobs.district_ranking, reference_sql.DISTRICT_RANKING),
    (report_jobs.condition_ranking, reference_sql.CONDITION_RANKING),
    (report_jobs.district_condition_head, reference_sql.DISTRICT_CONDITION_HEAD),
    (report_jobs.chart_series, reference_sql.CHART_SERIES),
    (report_jobs.ppm_histogram, reference_sql.PPM_HISTOGRAM),
    (report_jobs.top_priced_ads, reference_sql.TOP_PRICED_ADS),
    (report_jobs.price_report, reference_sql.AVG_BY_DISTRICT_CONDITION),
    (audit_jobs.price_text_audit, reference_sql.PRICE_TEXT_AUDIT),
    (audit_jobs.listing_quality_report, reference_sql.LISTING_QUALITY_REPORT),
    (audit_jobs.details_quality_report, reference_sql.DETAILS_QUALITY_REPORT),
    (audit_jobs.suspect_areas, reference_sql.SUSPECT_AREAS),
    (audit_jobs.cross_district_ads, reference_sql.CROSS_DISTRICT_ADS),
    (audit_jobs.case_colliding_ids, reference_sql.CASE_COLLIDING_IDS),
    (audit_jobs.condition_share_by_district, reference_sql.CONDITION_SHARE_BY_DISTRICT),
    (audit_jobs.daily_new_listings, reference_sql.DAILY_NEW_LISTINGS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_rows(rows_of(job(spark, path)), sql_rows(duck(path), sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_capture_keys_match_sql(spark, folder):
    path = data_dir(folder)
    got = detail_jobs.latest_ad_capture(spark, path).select(
        "url", "captures", "capture_id", "status", "fetched_at")
    assert_same_rows(rows_of(got), sql_rows(duck(path), reference_sql.LATEST_AD_CAPTURE_KEYS))
