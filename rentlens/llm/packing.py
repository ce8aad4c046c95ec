"""Batches for training that waste little on padding.

Texts are padded to the upper bound of their length bucket.  Dynamic programming
over the histogram of all lengths finds the bounds with the least padding in total,
and each bucket is cut into batches that hold a fixed budget of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.llm.tokens import WordPieceEncoder, tokenizer_file
from rentlens.llm.numbering import number_within
from rentlens.session import stored

BUCKETS = 16
BATCH_TOKENS = 65_536


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens`` of whole texts, one end mark included; a null text has only that."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordPieceEncoder(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(encoder.encode(t or "")) // 4 + 1 for t in batch["text"]]})
    return docs.select("doc_id", "text").mapInPandas(count, "doc_id bigint, n_tokens bigint")


def rounded_length(length: Column) -> Column:
    """``length`` rounded up to seven significant binary digits.

    Bucket bounds are chosen among these values: exact up to 128, then within
    1.6 %.  So the histogram has a few thousand rows whatever the lengths.
    """
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(length)) - 6, F.lit(0)))
    return (F.ceil(length / step) * step).cast("bigint")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` ascend; ``counts`` and ``tokens`` are the texts and tokens at each.
    """
    n = len(lengths)
    texts = np.concatenate(([0], np.cumsum(counts))).astype(float)
    total = np.concatenate(([0], np.cumsum(tokens))).astype(float)
    # padding[i, j]: of one bucket that holds lengths i to j.
    padding = lengths[None, :] * (texts[None, 1:] - texts[:-1, None]) - (total[None, 1:] - total[:-1, None])
    padding = np.where(np.arange(n)[:, None] <= np.arange(n)[None, :], padding, np.inf)
    cost, cuts = padding[0], []
    for _ in range(min(buckets, n) - 1):
        before = np.concatenate(([0.0], cost[:-1]))
        options = before[:, None] + padding
        cuts.append(options.argmin(axis=0))
        cost = options.min(axis=0)
    bounds, last = [], n - 1
    for cut in reversed(cuts):
        bounds.append(int(lengths[last]))
        last = int(cut[last]) - 1
        if last < 0:
            return bounds[::-1]
    return [int(lengths[last]), *bounds[::-1]]


def pack(counts: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place every document in a batch: ``doc_id, n_tokens, padded_tokens, bucket, batch, place``.

    ``counts`` holds ``doc_id, n_tokens`` of at least 1.  A batch is named by
    its bucket and number and takes as many texts as fit the budget once padded;
    a text longer than the budget is a batch of its own.  No text is cut or left
    out.  An empty table gives no rows.
    """
    counts = stored(counts.select("doc_id", "n_tokens").withColumn("rounded", rounded_length(F.col("n_tokens"))), "lengths")
    histogram = counts.groupBy("rounded").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n_tokens").alias("tokens")).toPandas().sort_values("rounded")
    bounds = best_bounds(*(histogram[c].to_numpy(np.int64) for c in histogram), buckets) if len(histogram) else [1]
    upper = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    placed = counts.withColumn("bucket", F.size(F.filter(upper, lambda b: b < F.col("rounded"))))
    numbered = number_within(placed, ["bucket"], ["doc_id"], "number")
    padded = F.element_at(upper, F.col("bucket") + 1)
    room = F.greatest(F.lit(1).cast("bigint"), F.floor(F.lit(batch_tokens) / padded))
    return numbered.select(
        "doc_id", "n_tokens", padded.alias("padded_tokens"), "bucket",
        F.floor(F.col("number") / room).alias("batch"), (F.col("number") % room).cast("int").alias("place"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into batches by their length in tokens."""
    return pack(token_counts(corpus.read(spark, folder, "documents"), tokenizer_file(None, "word_bpe_49k.json")))
