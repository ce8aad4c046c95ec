"""Approximate reports, learned estimates and repost clusters, checked against
exact answers, held-out accuracy and their defining properties."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rentlens.plans import inputs, report_jobs
from tests.conftest import data_dir


def _sorted_values(spark, path, keys):
    groups = defaultdict(list)
    for r in inputs.priced(spark, path).select(*keys, "price_per_sq_meter").collect():
        groups[tuple(r[k] for k in keys)].append(r.price_per_sq_meter)
    return {k: sorted(v) for k, v in groups.items()}


def _rank_ok(values, x, target_rank, slack):
    lo = next(i for i, v in enumerate(values) if v == x) + 1
    hi = len(values) - next(i for i, v in enumerate(reversed(values)) if v == x)
    return lo - slack <= target_rank <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_bound(spark, folder):
    path = data_dir(folder)
    exact = _sorted_values(spark, path, ["district"])
    for r in report_jobs.approx_median_by_district(spark, path).collect():
        values = exact[(r.district,)]
        assert r.rows == len(values)
        assert _rank_ok(values, r.approx_median, (len(values) + 1) / 2, 0.01 * len(values) + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, folder):
    path = data_dir(folder)
    exact = _sorted_values(spark, path, ["district", "condition"])
    for r in report_jobs.approx_price_quantiles(spark, path).collect():
        values = exact[(r.district, r.condition)]
        qs = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert qs == sorted(qs)
        for q, x in zip([0.1, 0.25, 0.5, 0.75, 0.9], qs):
            assert _rank_ok(values, x, q * len(values), max(1.0, 0.01 * len(values)) + 1)


def test_approx_distinct_within_five_percent(spark):
    path = data_dir("sf0.01")
    cleaned = inputs.cleaned(spark, path).filter(F.col("card_id").isNotNull())
    exact = {r.district: r.n for r in cleaned.groupBy("district").agg(
        F.countDistinct("card_id").alias("n")).collect()}
    for r in report_jobs.approx_distinct_ads(spark, path).collect():
        assert abs(r.approx_ads - exact[r.district]) <= 0.05 * exact[r.district]
