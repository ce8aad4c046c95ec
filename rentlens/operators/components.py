"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links``; the component is its smallest node.

    Alternates two steps until the links no longer change.  The large step
    hangs each node's larger neighbours on its smallest neighbour, the small
    step does so with its smaller ones.  Distances shrink by a constant factor
    each time, so a chain of n links takes about log n rounds.  Every round is
    a few aggregations and joins; nothing is gathered per component.
    """
    edges = stored(_oriented(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    before = None
    while True:
        edges = stored(_small_step(_large_step(edges)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``u`` to the smaller node ``v``."""
    return (links.filter(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return _oriented(both.filter(F.col("v") > F.col("u")).join(least, "u")
                     .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_step(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    return _oriented(edges.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                     .unionByName(least.select("u", F.col("low").alias("v"))))
