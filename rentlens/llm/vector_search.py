"""Exact nearest neighbours by inner product through a vector-approximation file.

Every vector is also stored as one byte per component: the cell of a grid spanned
between its own smallest and largest component.  Cells bound each component from both
sides, so a scan of the small file bounds all scores.  Exact vectors are then read in
the order of their bounds until no vector left could be among the k best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.session import stored

# Rows of the approximation file, and queries, that one task scans together.
DATA_BLOCK, QUERY_BLOCK = 8192, 2048
# Larger components count as infinite, as their products would be; every 32-bit number is below it.
LARGEST = 1e140


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v``: components as floor(scale * x); vectors with a missing or non-finite one are left out.

    The whole numbers are held as doubles, which are exact for them at any size.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))

    def whole(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)

    return vectors.filter(F.col("embedding").isNotNull()).filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: whole(x.cast("double") * scale)).alias("v"))


def _approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        low, step, cells = [], [], []
        for v in batch["v"]:
            base = v.min() if len(v) else 0.0
            width = (v.max() - base) // 256 + 1 if len(v) else 1.0
            low.append(base)
            step.append(width)
            cells.append(np.minimum((v - base) // width, 255).astype(np.uint8).tobytes())
        yield pd.DataFrame({"vec_id": batch["vec_id"], "low": low, "step": step, "cells": cells})


def inner_product(v: np.ndarray, w: np.ndarray) -> int:
    """The exact product of two vectors of whole numbers, however large."""
    if not len(v) or np.abs(v).max() * np.abs(w).max() * len(v) < 2.0 ** 53:
        return int(v @ w)
    return sum(int(a) * int(b) for a, b in zip(v, w))


def sortable(number: int) -> bytes:
    """Bytes that sort as the whole numbers do: the sign and length first."""
    digits = abs(number).to_bytes((number.bit_length() + 7) // 8, "big")
    if number < 0:
        return (0x8000 - len(digits)).to_bytes(2, "big") + bytes(255 - d for d in digits)
    return (0x8000 + len(digits)).to_bytes(2, "big") + digits


def _multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        products = [inner_product(v, w) for v, w in zip(batch["v"], batch["w"])]
        yield pd.DataFrame({
            "query_id": batch["query_id"], "vec_id": batch["vec_id"], "exact": list(map(sortable, products)),
            "value": list(map(float, products)), "score": [max(-1 << 63, min((1 << 63) - 1, p)) for p in products]})


def _scan(k: int):
    """Candidates of one block of queries within one block of cells."""
    def scan(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for size, group in queries.groupby(queries["v"].map(len)):
            same = data[data["cells"].map(len) == size]
            if same.empty:
                continue
            ids, step = same["vec_id"].to_numpy(), same["step"].to_numpy(float)
            cells = np.frombuffer(b"".join(same["cells"]), np.uint8).reshape(len(same), size).astype(float)
            corner = cells * step[:, None] + same["low"].to_numpy(float)[:, None]
            for query, v in zip(group["query_id"], group["v"]):
                v = np.asarray(v, float)
                at_corner = corner @ v
                slack = 1e-12 * ((np.abs(corner) + step[:, None]) @ np.abs(v) + 1)  # rounding of cells and sums
                least = at_corner + (step - 1) * np.minimum(v, 0).sum() - slack
                most = at_corner + (step - 1) * np.maximum(v, 0).sum() + slack
                other = ids != query
                bounds = least[other]
                enough = np.partition(bounds, len(bounds) - k)[len(bounds) - k] if len(bounds) > k else -np.inf
                near = np.flatnonzero(other & (most >= enough))
                parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "least": least[near], "most": most[near]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "least": [], "most": []})
    return scan


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query.

    Both tables hold ``vec_id, v`` with whole numbers; a query is not its own
    neighbour, ties go to the smaller id, and fewer than k rows come back where
    there are no more.  Vectors of different lengths are not compared.  Ids must
    be distinct.  A score beyond 64 bits is given as the nearest number within them,
    ranked by its true value.
    """
    # Of equal vectors only the first k + 1 can be in a result.
    order = Window.partitionBy("v").orderBy("vec_id")
    distinct = vectors.select("vec_id", "v").withColumn("copy", F.row_number().over(order)).filter(F.col("copy") <= k + 1)
    exact = stored(distinct.drop("copy"), "vectors")
    cells = stored(exact.mapInPandas(_approximate, "vec_id bigint, low double, step double, cells binary"), "cells")
    queries = stored(queries.select(F.col("vec_id").alias("query_id"), "v"), "queries")
    data_blocks = max(1, -(-cells.count() // DATA_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(column: str, blocks: int):
        return F.pmod(F.xxhash64(column), F.lit(blocks))

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))

    left = cells.select("*", block("vec_id", data_blocks).alias("d"), every(query_blocks).alias("q"))
    right = queries.select("*", block("query_id", query_blocks).alias("q"), every(data_blocks).alias("d"))
    bounded = left.groupBy("d", "q").cogroup(right.groupBy("d", "q")).applyInPandas(
        lambda a, b: _scan(k)(a, b), "query_id bigint, vec_id bigint, least double, most double")
    # Exact vectors are read in the order of what they can reach at best.  The k-th best of the
    # first ones tells how far to read on; whatever comes later is certain to be no better.
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("most"), "vec_id")
    ordered = stored(bounded.select("query_id", "vec_id", "most", F.row_number().over(by_bound).alias("turn")), "bounds")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("exact"), "vec_id")

    def read(chosen: DataFrame) -> DataFrame:
        return chosen.select("query_id", "vec_id").join(exact, "vec_id").join(
            queries.withColumnRenamed("v", "w"), "query_id").mapInPandas(
            _multiply, "query_id bigint, vec_id bigint, exact binary, value double, score bigint")

    first = stored(read(ordered.filter(F.col("turn") <= 2 * k)), "first_scores")
    reached = first.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") == k).select("query_id", "value")
    later = ordered.filter(F.col("turn") > 2 * k).join(reached, "query_id").filter(F.col("most") >= F.col("value"))
    return (first.unionByName(read(later)).withColumn("rank", F.row_number().over(by_score))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all."""
    vectors = scaled(corpus.read(spark, folder, "embeddings"), 1024)
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)
