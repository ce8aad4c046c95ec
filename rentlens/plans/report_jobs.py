"""Price reports: priced rows, means, medians, rankings, pivot and chart series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import pricing, quality, reports
from rentlens.plans import inputs
from rentlens.session import stored, work_path
from rentlens.sources import tables, writers


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined (details, cleaned listing) row with a positive price per square metre."""
    return inputs.priced(spark, data_dir)


def join_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side and joined rows per (district, card_id) of the details join."""
    return pricing.join_audit(inputs.cleaned(spark, data_dir), tables.card_details(spark, data_dir))


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw listing amount converted to local money."""
    return quality.normalize_currency(tables.raw_listings(spark, data_dir))


def numeric_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every details row with the number read from its area text."""
    return quality.numeric_area(tables.card_details(spark, data_dir))


def avg_by_district_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre per district and condition (the flagship report)."""
    return reports.avg_by_district_condition(inputs.pairs(spark, data_dir, ("condition",)),
                                             tables.districts(spark, data_dir))


def median_by_district_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per square metre per district and condition."""
    return reports.median_by_district_condition(inputs.pairs(spark, data_dir, ("condition",)))


def avg_by_district_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre per district and number of rooms."""
    return reports.avg_by_district_rooms(inputs.pairs(spark, data_dir, ("number_rooms",)))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre per district and posting month."""
    return reports.monthly_price_trend(inputs.pairs(spark, data_dir, ("posted_month",)))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and exact median over all priced rows."""
    return reports.overall_summary(inputs.pairs(spark, data_dir, ()))


def _coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_coverage(inputs.cleaned(spark, data_dir),
                                     tables.card_details(spark, data_dir),
                                     tables.districts(spark, data_dir))


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts have both inputs; raises when none has."""
    coverage = _coverage(spark, data_dir)
    reports.require_coverage(coverage)
    return coverage


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced rows per loaded district and in total."""
    return reports.listing_counts(inputs.pairs(spark, data_dir, ()), _coverage(spark, data_dir))


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts ranked by mean price per square metre."""
    return reports.district_ranking(inputs.pairs(spark, data_dir, ()), tables.districts(spark, data_dir))


def condition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions ranked by mean price per square metre."""
    return reports.condition_ranking(inputs.pairs(spark, data_dir, ("condition",)))


def district_condition_head(spark: SparkSession, data_dir: str,
                            district: str = "northgate") -> DataFrame:
    """One district's mean by condition without the validity filter, first five labels."""
    cleaned = inputs.cleaned(spark, data_dir).filter(F.col("district") == district)
    det = tables.card_details(spark, data_dir).filter(F.col("district") == district)
    pairs = pricing.weighted_pairs(cleaned, det, None, keep_invalid=True, detail_cols=("condition",))
    return reports.district_condition_head(pairs)


def _stored_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The means, joined once: the pivot reads them for its column list and again for its cells."""
    return stored(avg_by_district_condition(spark, data_dir), "means")


def condition_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions by districts table of mean price per square metre."""
    return reports.condition_pivot(_stored_means(spark, data_dir),
                                   tables.districts(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar segments of the stacked and grouped charts."""
    return reports.chart_series(_stored_means(spark, data_dir),
                                tables.districts(spark, data_dir))


def ppm_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per district and price-per-square-metre bucket."""
    return reports.ppm_histogram(inputs.pairs(spark, data_dir, ()))


def top_priced_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-priced ads per square metre in each district."""
    return reports.top_priced_ads(inputs.pairs(spark, data_dir, ()))


def approx_median_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per square metre per district."""
    return reports.approx_median_by_district(inputs.priced(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles per district and condition."""
    return reports.approx_price_quantiles(inputs.priced(spark, data_dir))


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ads per district in the cleaned listings."""
    return reports.approx_distinct_ads(inputs.cleaned(spark, data_dir))


@dataclass
class PriceReport:
    means: DataFrame
    pivot: DataFrame
    summary: DataFrame
    counts: DataFrame
    district_ranking: DataFrame
    condition_ranking: DataFrame
    chart_series: DataFrame
    skipped: list[str]


def run_price_report(cleaned: DataFrame, details: DataFrame, districts: DataFrame,
                     output: str, candidates: DataFrame | None = None) -> PriceReport:
    """Join, price and report, writing the priced table and every report.

    Fails when no district has both inputs; districts lacking one are listed
    in ``skipped``.  The priced rows are written by district; every report
    comes from that one table, reduced to distinct value combinations with
    their counts, and is written under ``output``/reports, then read back.
    ``candidates`` may name the listings that have a price, where they can be
    read without cleaning; only the coverage then needs ``cleaned``.
    """
    spark = cleaned.sparkSession
    coverage = writers.write_report(reports.district_coverage(cleaned, details, districts), output, "district_coverage")
    skipped = reports.require_coverage(coverage)
    rows = pricing.priced_listings(cleaned if candidates is None else candidates, details, districts)
    writers.write_by_district(rows, f"{output}/priced")
    priced = writers.read_partitioned(spark, f"{output}/priced", rows.schema)
    pairs = writers.write_table(pricing.pairs_from_priced(priced), f"{output}/pairs")

    def saved(name: str, df: DataFrame) -> DataFrame:
        return writers.write_table(df, f"{output}/reports/{name}")

    means = saved("means", reports.avg_by_district_condition(pairs, districts))
    return PriceReport(
        means=means,
        pivot=saved("condition_pivot", reports.condition_pivot(means, districts)),
        summary=saved("overall_summary", reports.overall_summary(pairs)),
        counts=saved("listing_counts", reports.listing_counts(pairs, coverage)),
        district_ranking=saved("district_ranking", reports.district_ranking(pairs, districts)),
        condition_ranking=saved("condition_ranking", reports.condition_ranking(pairs)),
        chart_series=saved("chart_series", reports.chart_series(means, districts)),
        skipped=skipped)


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price report job; returns the means by district and condition."""
    out = work_path(spark, "price_report", fresh=True)
    return run_price_report(inputs.cleaned(spark, data_dir), tables.card_details(spark, data_dir),
                            tables.districts(spark, data_dir), out,
                            pricing.priced_candidates(tables.raw_listings(spark, data_dir))).means
