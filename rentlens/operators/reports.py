"""Reports on priced pairs: means, medians, rankings, pivot, chart series and more.

Every function takes the weighted pairs of ``pricing.weighted_pairs`` (or the
tables it needs) and returns a small DataFrame.  A pair of weight ``w``
stands for ``w`` joined rows, so counts are sums of ``w`` and means are
weighted means of the per-row ratios, never total price over total area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens import config
from rentlens.operators.dims import broadcast_if_small
from rentlens.operators.pricing import fill_condition
from rentlens.operators.quantiles import weighted_median

PPM = "price_per_sq_meter"


def _mean_aggs():
    return [(F.sum(F.col(PPM) * F.col("w")) / F.sum("w")).alias("avg_price_per_sq_meter"),
            F.sum("w").cast("bigint").alias("rows")]


def _names(districts: DataFrame) -> DataFrame:
    return broadcast_if_small(districts.select("district", "display_name", "position"))


def avg_by_district_condition(pairs: DataFrame, districts: DataFrame) -> DataFrame:
    """Mean price per square metre and row count per (district, condition)."""
    means = pairs.groupBy("district", "condition").agg(*_mean_aggs())
    return means.join(_names(districts), "district").select(
        "district", "display_name", "position", "condition", "avg_price_per_sq_meter", "rows")


def median_by_district_condition(pairs: DataFrame) -> DataFrame:
    """Exact median price per square metre per (district, condition)."""
    return weighted_median(pairs, ["district", "condition"], PPM, "w",
                           out="median_price_per_sq_meter")


def avg_by_district_rooms(pairs: DataFrame) -> DataFrame:
    """Mean price per square metre per (district, number of rooms); NULL rooms group together."""
    return pairs.groupBy("district", "number_rooms").agg(*_mean_aggs()).select(
        "district", "number_rooms", "rows", "avg_price_per_sq_meter")


def monthly_price_trend(pairs: DataFrame) -> DataFrame:
    """Mean price per square metre per district and posting month (first day of the month).

    Rows whose details carry no posting date form a NULL month.
    """
    return pairs.groupBy("district", "posted_month").agg(*_mean_aggs()).select(
        "district", "posted_month", "rows", "avg_price_per_sq_meter")


def overall_summary(pairs: DataFrame) -> DataFrame:
    """Row count, mean and exact median over all priced rows, from one pass."""
    spark = pairs.sparkSession
    stats = weighted_median(pairs.withColumn("_all", F.lit(1)), ["_all"], PPM, "w",
                            out="median", mean="mean")
    # No priced rows: one row of zero count and NULL statistics.
    empty = spark.createDataFrame([(1,)], "_all int")
    return (empty.join(stats, "_all", "left")
            .select(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "mean", "median"))


def _ranked(means: DataFrame, key: str) -> DataFrame:
    order = Window.orderBy(F.col("avg_price_per_sq_meter").desc(), F.col(key).asc())
    return means.withColumn("rank", F.row_number().over(order).cast("int"))


def district_ranking(pairs: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts by mean price per square metre, highest first; ties by slug."""
    means = pairs.groupBy("district").agg(*_mean_aggs())
    ranked = _ranked(means, "district")
    return ranked.join(_names(districts), "district").select(
        "rank", "district", "display_name", "avg_price_per_sq_meter", "rows")


def condition_ranking(pairs: DataFrame) -> DataFrame:
    """Conditions by mean price per square metre, highest first; ties by label."""
    means = pairs.groupBy("condition").agg(*_mean_aggs())
    return _ranked(means, "condition").select("rank", "condition", "avg_price_per_sq_meter", "rows")


def district_condition_head(pairs_unfiltered: DataFrame, n: int = 5) -> DataFrame:
    """Mean by condition without the validity filter; the first ``n`` labels in label order.

    Zero ratios count; a condition with no usable ratio keeps a NULL mean.
    """
    has = F.col(PPM).isNotNull() & ~F.isnan(PPM)
    means = pairs_unfiltered.groupBy("condition").agg(
        (F.sum(F.when(has, F.col(PPM) * F.col("w"))) / F.sum(F.when(has, F.col("w"))))
        .alias("avg_price_per_sq_meter"))
    ranked = means.withColumn("rank", F.row_number().over(Window.orderBy("condition")).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("rank", "condition", "avg_price_per_sq_meter")


def ppm_histogram(pairs: DataFrame, width: float = config.HISTOGRAM_BUCKET) -> DataFrame:
    """Rows per district and fixed-width price-per-square-metre bucket."""
    bucket = (F.floor(F.col(PPM) / F.lit(width)) * F.lit(width)).cast("double")
    return pairs.groupBy("district", bucket.alias("bucket_start")).agg(
        F.sum("w").cast("bigint").alias("rows"))


def top_priced_ads(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ads with the highest price per square metre in each district.

    Per ad the largest ratio counts; ties go to the smaller id.  The filter on
    the row number lets Spark insert a partial per-group limit before the
    shuffle, so each task ships at most ``k`` rows per district.
    """
    per_ad = (pairs.filter(F.col("card_id").isNotNull())
              .groupBy("district", "card_id").agg(F.max(PPM).alias("max_price_per_sq_meter")))
    order = Window.partitionBy("district").orderBy(
        F.col("max_price_per_sq_meter").desc(), F.col("card_id").asc())
    return (per_ad.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("district", "rank", "card_id", "max_price_per_sq_meter"))


def condition_pivot(means: DataFrame, districts: DataFrame) -> DataFrame:
    """Conditions as rows, districts with data as columns (display names, presentation order).

    The column list is the handful of districts present, fetched from the
    aggregated means; the pivot itself runs as an aggregation.
    """
    present = [r["display_name"] for r in
               means.select("display_name", "position").distinct()
               .orderBy("position", "display_name").collect()]
    return (means.groupBy("condition").pivot("display_name", present)
            .agg(F.first("avg_price_per_sq_meter")).orderBy("condition"))


def chart_series(means: DataFrame, districts: DataFrame) -> DataFrame:
    """One bar segment per (condition, district column) of the pivot, empty cells included.

    ``label`` is the value rounded half to even with thousands separators ('' when
    empty), ``series_index`` the condition's place in label order, ``color_slot``
    that index modulo 10, and ``stack_base`` the sum of the values below it in
    the same district's stacked bar.
    """
    pivot = condition_pivot(means, districts)
    names = [c for c in pivot.columns if c != "condition"]
    if not names:
        return means.sparkSession.createDataFrame(
            [], "condition string, display_name string, position int, value double, "
                "label string, series_index int, color_slot int, stack_base double")
    cells = pivot.unpivot("condition", names, "display_name", "value")
    conditions = pivot.select("condition").withColumn(
        "series_index", (F.dense_rank().over(Window.orderBy("condition")) - 1).cast("int"))
    below = Window.partitionBy("display_name").orderBy("series_index").rowsBetween(
        Window.unboundedPreceding, -1)
    dims = broadcast_if_small(districts.select("display_name", "position"))
    return (cells.join(conditions, "condition").join(dims, "display_name")
            .select(
                "condition", "display_name", "position", F.col("value").cast("double"),
                F.when(F.col("value").isNull(), F.lit("")).otherwise(
                    F.format_number(F.col("value"), 0)).alias("label"),
                "series_index",
                (F.col("series_index") % 10).cast("int").alias("color_slot"),
                F.coalesce(F.sum("value").over(below), F.lit(0.0)).cast("double").alias("stack_base")))


def district_coverage(cleaned: DataFrame, details: DataFrame, districts: DataFrame) -> DataFrame:
    """Per dimension district: has cleaned listings, has details, and is used (both)."""
    with_listings = cleaned.select("district").distinct().withColumn("has_listings", F.lit(True))
    with_details = details.select("district").distinct().withColumn("has_details", F.lit(True))
    out = (districts.select("district", "display_name")
           .join(with_listings, "district", "left").join(with_details, "district", "left"))
    hl = F.coalesce(F.col("has_listings"), F.lit(False))
    hd = F.coalesce(F.col("has_details"), F.lit(False))
    return out.select("district", "display_name", hl.alias("has_listings"),
                      hd.alias("has_details"), (hl & hd).alias("used"))


def require_coverage(coverage: DataFrame) -> list[str]:
    """The skipped districts; raises when no district has both inputs."""
    rows = coverage.select("district", "used").collect()
    if not any(r["used"] for r in rows):
        raise ValueError("no district has both cleaned listings and details")
    return sorted(r["district"] for r in rows if not r["used"])


def listing_counts(pairs: DataFrame, coverage: DataFrame) -> DataFrame:
    """Priced rows per loaded district (possibly 0), plus a total row with the district count."""
    loaded = coverage.filter("used").select("district")
    counts = pairs.groupBy("district").agg(F.sum("w").alias("n"))
    per = loaded.join(counts, "district", "left").select(
        "district", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))
    rolled = per.rollup("district").agg(F.sum("rows").alias("rows"),
                                         F.count("district").alias("n_districts"),
                                         F.grouping_id().alias("g"))
    return rolled.select("district", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                         F.when(F.col("g") == 1, F.col("n_districts")).cast("int")
                         .alias("districts_loaded"))


def condition_share_by_district(details: DataFrame,
                                not_specified: str = config.NOT_SPECIFIED) -> DataFrame:
    """Share of details rows per condition within each district; shares sum to 1."""
    counts = details.groupBy("district", fill_condition(F.col("condition"), not_specified)
                             .alias("condition")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("district"))
    return counts.select("district", "condition", F.col("rows").cast("bigint"),
                         (F.col("rows") / total).alias("share"))


def approx_median_by_district(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per district from a mergeable quantile sketch.

    The rank error is at most ``rows / accuracy``; partial sketches combine
    map-side, so no value list is gathered anywhere.
    """
    return priced.groupBy("district").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(PPM, 0.5, accuracy).alias("approx_median"))


def approx_price_quantiles(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles per (district, condition) from one sketch each."""
    qs = F.percentile_approx(PPM, [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    return priced.groupBy("district", "condition").agg(
        F.count(F.lit(1)).alias("rows"), qs.alias("q")).select(
        "district", "condition", "rows",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])])


def approx_distinct_ads(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per district (HyperLogLog++), with the exact row count."""
    return (cleaned.filter(F.col("card_id").isNotNull()).groupBy("district").agg(
        F.approx_count_distinct("card_id", rsd).cast("bigint").alias("approx_ads"),
        F.count(F.lit(1)).alias("rows")))

