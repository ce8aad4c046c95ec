"""Exact weighted medians without gathering a group into one task.

Values are range-partitioned on (group, value), so a large group spreads over
many tasks.  Each task's weight per group gives the rank offset of the task's
slice, a running sum inside each slice gives every value's rank range, and
the values holding the middle ranks are picked out.  The only table that
meets every task is the slice-offset table: one row per (range partition,
group), bounded by partitions plus groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_median(df: DataFrame, group_cols: list[str], value: str, weight: str,
                    out: str = "median", mean: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group, each row counting ``weight`` times.

    For an even total weight the two middle values are averaged.  Returns the
    group columns, ``rows`` (total weight) and ``out``; with ``mean`` also the
    weighted mean under that name, from the same pass.
    """
    g = list(group_cols)
    vals = (df.groupBy(*g, value).agg(F.sum(weight).alias("_w"))
            .repartitionByRange(*g, value)
            .withColumn("_pid", F.spark_partition_id()))
    # The partition id must not change between the two uses below.
    vals = vals.checkpoint()
    slices = vals.groupBy("_pid", *g).agg(F.sum("_w").alias("_pw"),
                                           F.sum(F.col(value) * F.col("_w")).alias("_ps"))
    group_w = Window.partitionBy(*g) if g else Window.partitionBy()
    offsets = slices.select(
        "_pid", *g,
        F.coalesce(F.sum("_pw").over(group_w.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_pw").over(group_w).alias("_n"),
        F.sum("_ps").over(group_w).alias("_sum"))
    within = Window.partitionBy("_pid", *g).orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (vals.withColumn("_before", F.coalesce(F.sum("_w").over(within), F.lit(0)))
              .join(offsets, ["_pid", *g] if g else ["_pid"]))
    lo = F.col("_off") + F.col("_before") + 1
    hi = F.col("_off") + F.col("_before") + F.col("_w")
    r1 = F.floor((F.col("_n") + 1) / 2)
    r2 = F.floor(F.col("_n") / 2) + 1
    picks = ranked.select(
        *g, "_n", "_sum",
        F.when((lo <= r1) & (r1 <= hi), F.col(value)).alias("_v1"),
        F.when((lo <= r2) & (r2 <= hi), F.col(value)).alias("_v2"),
    ).filter(F.col("_v1").isNotNull() | F.col("_v2").isNotNull())
    agg = picks.groupBy(*g).agg(
        F.first("_n").alias("rows"), F.first("_sum").alias("_sum"),
        F.max("_v1").alias("_v1"), F.max("_v2").alias("_v2"))
    cols = [*g, F.col("rows").cast("bigint"), ((F.col("_v1") + F.col("_v2")) / 2).alias(out)]
    if mean:
        cols.append((F.col("_sum") / F.col("rows")).alias(mean))
    return agg.select(*cols)
