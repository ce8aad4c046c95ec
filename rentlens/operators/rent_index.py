"""A monthly rent index that a changing mix of flats doesn't distort.

The logarithm of the rent per square metre is explained by a month, a district and a
condition effect, fitted by least squares over all offers.  Conditions are free text, so
there may be any number of them.  Their effects are therefore eliminated inside Spark: what
remains are equations for months and districts alone, whose number doesn't grow with the
offers, and these are solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored

SCHEMA = "month date, offers bigint, rent_index double"
# Share of an effect that may be left undetermined by rounding.
ROUNDING = 1e-6


def offers_of(pairs: DataFrame) -> DataFrame:
    """Distinct dated offers of priced pairs: an ad with two prices makes two offers."""
    ppm = F.col("price_per_sq_meter")
    return pairs.filter(F.col("card_id").isNotNull() & F.col("date").isNotNull() & (ppm < float("inf"))).select(
        "district", "card_id", "condition", "date", "price_per_sq_meter").distinct()


def rent_index(offers: DataFrame) -> DataFrame:
    """One row per month with offers; the earliest has 100.

    The index is null where the offers don't say how a month compares with the earliest,
    as when no chain of common districts and conditions leads from one to the other.
    """
    spark = offers.sparkSession
    cells = stored(offers.groupBy("condition", F.trunc("date", "month").alias("month"), "district").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("price_per_sq_meter")).alias("y")), "index_cells")
    # Every offer belongs to two levels, its month and its district.
    levels = cells.select("condition", "n", "y", F.explode(F.array(
        F.concat(F.lit("m"), F.col("month").cast("string")), F.concat(F.lit("d"), "district"))).alias("level"))
    totals = cells.groupBy("condition").agg(F.sum("n").alias("all_n"), F.sum("y").alias("all_y"))
    held = levels.groupBy("condition", "level").agg(F.sum("n").alias("n")).join(totals, "condition")
    own = levels.groupBy("level").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).orderBy("level").collect()
    if not own:
        return spark.createDataFrame([], SCHEMA)
    at = {r.level: i for i, r in enumerate(own)}
    matrix, right = np.diag([float(r.n) for r in own]), np.array([r.y for r in own])
    for r in cells.groupBy("month", "district").agg(F.sum("n").alias("n")).collect():
        i, j = at[f"m{r.month}"], at[f"d{r.district}"]
        matrix[i, j] = matrix[j, i] = r.n
    # Taking out the mean of each condition leaves the part that months and districts explain.
    other = held.select("condition", F.col("level").alias("other"), F.col("n").alias("other_n"))
    for r in (held.join(other, "condition").groupBy("level", "other")
              .agg(F.sum(F.col("n") * F.col("other_n") / F.col("all_n")).alias("part")).collect()):
        matrix[at[r.level], at[r.other]] -= r.part
    for r in held.groupBy("level").agg(F.sum(F.col("n") * F.col("all_y") / F.col("all_n")).alias("part")).collect():
        right[at[r.level]] -= r.part
    return spark.createDataFrame(_solved(matrix, right, own), SCHEMA)


def _solved(matrix: np.ndarray, right: np.ndarray, levels: list) -> list[tuple]:
    """Index of each month from the equations ``matrix @ effects = right``."""
    # Scaled by their offers, levels with few offers are as well determined as large ones.
    scale = 1 / np.sqrt([float(r.n) for r in levels])
    scaled = matrix * scale[:, None] * scale
    inverse = np.linalg.pinv(scaled, rcond=1e-11, hermitian=True)
    effects = scale * (inverse @ (scale * right))
    months = [i for i, r in enumerate(levels) if r.level.startswith("m")]
    rows = []
    for i in months:
        # The difference is determined exactly if the equations reproduce it.
        difference = np.zeros(len(levels))
        difference[i] += scale[i]
        difference[months[0]] -= scale[months[0]]
        left = np.abs(difference - scaled @ (inverse @ difference)).max()
        known = left <= ROUNDING * max(np.abs(difference).max(), 1e-300)
        rows.append((np.datetime64(levels[i].level[1:]).item(), levels[i].n,
                     float(100 * np.exp(effects[i] - effects[months[0]])) if known else None))
    return rows
