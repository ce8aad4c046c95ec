"""Uniform shuffle of a table into shards of exactly equal size.

The number of rows that each input partition sends to each shard is drawn first,
from the hypergeometric law that a uniform shuffle of all rows would follow.
Then each partition is permuted on its own and cut by its row of that matrix, the
rows are exchanged once, and each shard is permuted again.  The outcome is a
uniform random order, and no shard's size depends on chance.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.llm.numbering import number_within
from rentlens.session import stored

# Numbers in a communication matrix that is sent to every task; a larger one is joined by shuffle.
BROADCAST_COUNTS = 4_000_000


def hypergeometric(rng: random.Random, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement, are ``wanted`` ones.

    Inverts the distribution from its mode outwards, so the cost is about the
    standard deviation and populations may be of any size.
    """
    low, high = max(0, draws - others), min(draws, wanted)
    if low == high:
        return low

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    up = down = mode = min(high, max(low, (draws + 1) * (wanted + 1) // (wanted + others + 2)))
    p_up = p_down = math.exp(ways(wanted, mode) + ways(others, draws - mode) - ways(wanted + others, draws))
    left = rng.random() - p_up
    while left > 0 and p_up + p_down > 0:
        p_up *= (wanted - up) * (draws - up) / ((up + 1) * (others - draws + up + 1)) if up < high else 0
        up += 1
        left -= p_up
        if left <= 0:
            return up
        p_down *= down * (others - draws + down) / ((wanted - down + 1) * (draws - down + 1)) if down > low else 0
        down -= 1
        left -= p_down
        if left <= 0:
            return down
    return mode


def communication_matrix(sizes: dict[int, int], shards: int, seed: int) -> list[tuple[int, list[int]]]:
    """For each partition, where its rows for shard 1, 2, ... begin in its permuted order."""
    rng = random.Random(seed)
    total = sum(sizes.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    rows = []
    for part, left in sorted(sizes.items()):
        others, end, ends = sum(room), 0, []
        for shard in range(shards):
            others -= room[shard]
            sent = hypergeometric(rng, room[shard], others, left)
            room[shard] -= sent
            left -= sent
            end += sent
            ends.append(end)
        rows.append((part, ends[:-1]))
    return rows


def shuffle_into_shards(table: DataFrame, key: list[str], shards: int, seed: int = 7) -> DataFrame:
    """All rows and columns of ``table`` with ``shard`` and ``slot``, a gapless place in the shard.

    Shard sizes differ by one row at most.  The permuted partitions are stored
    once, with each row's place: another scan may cut the same files differently.
    Whole rows are then exchanged once, on their way into the shards.
    ``key`` should tell rows apart; rows that agree in it, nulls included, are
    dealt like any others.  An empty table gives no rows.  Columns named ``shard``
    or ``slot`` are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in table.columns if c not in ("shard", "slot")])
    keys = [F.col("row")[name] for name in key]
    placed = stored(table.select(row.alias("row")).sortWithinPartitions(F.xxhash64(F.lit(seed), *keys), *keys)
                    .select("row", F.monotonically_increasing_id().alias("place"))
                    .select("row", F.shiftright("place", 33).cast("int").alias("part"),
                            F.col("place").bitwiseAND((1 << 33) - 1).alias("place")), "permuted")
    sizes = {r[0]: r[1] for r in placed.groupBy("part").count().collect()}
    matrix = table.sparkSession.createDataFrame(communication_matrix(sizes, shards, seed), "part int, ends array<bigint>")
    if len(sizes) * shards <= BROADCAST_COUNTS:
        matrix = F.broadcast(matrix)
    dealt = placed.join(matrix, "part").select(
        "row", "part", "place", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"))
    return number_within(dealt, ["shard"], ["part", "place"], "slot", seed + 1).select("row.*", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, with the size and checksum of each text."""
    placed = shuffle_into_shards(corpus.read(spark, folder, "documents"), ["doc_id"], 40)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
