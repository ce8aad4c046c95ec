"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, groups: list[str], key: list[str], name: str, seed: int = 0,
                  slice_rows: int = 250_000) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in an order shuffled by ``seed``.

    A group is cut into slices by the hash of ``key``, numbered slice by slice,
    and each slice starts where the slices before it end.  So no task ever
    holds a whole group, and equal inputs give equal numbers.  ``df`` must give
    the same rows each time it is read, as its slices are counted first.
    """
    slices = max(1, -(-df.count() // slice_rows))
    mixed = F.xxhash64(F.lit(seed), *key)
    cut = df.withColumn("_mixed", mixed).withColumn(
        "_slice", F.pmod(F.shiftright("_mixed", 17), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select(*groups, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*groups, "_slice").orderBy("_mixed", *key)
    return (cut.withColumn("_row", F.row_number().over(inside))
            .join(starts, [*groups, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_mixed", "_slice", "_row", "_start"))
