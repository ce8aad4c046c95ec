"""Joins that split hot keys off instead of shuffling them into one task.

One ad can hold a large share of all listing rows (a promoted ad repeats on
every result page).  A shuffle join sends all rows of a key to one task, so
such a key would make one task do a large share of the work.  These joins
find the keys of the large side with more than ``threshold`` rows (one
aggregation that combines map-side), then:

* rows of cold keys join normally (Spark picks the strategy);
* rows of hot keys stay where they are and meet a broadcast of the other
  side's rows for those keys, provided that broadcast passes a size check.
  Otherwise everything joins normally and adaptive skew handling applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.dims import broadcast_if_small

# Rows per key above which a key is treated as hot.
HOT_KEY_ROWS = 1_000_000


def _key_match(keys: list[str], null_safe: tuple[int, ...]) -> F.Column:
    """Columns ``keys`` equal to the hot-key columns ``_hot_0``, ``_hot_1``, ..."""
    cond = None
    for i, k in enumerate(keys):
        left, right = F.col(k), F.col(f"_hot_{i}")
        e = left.eqNullSafe(right) if i in null_safe else left == right
        cond = e if cond is None else cond & e
    return cond


def hot_keys(df: DataFrame, keys: list[str], threshold: int) -> DataFrame:
    """Keys of ``df`` with more than ``threshold`` rows, as ``_hot_0``, ``_hot_1``, ..."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > threshold).select(
        *[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(keys)])


def split_hot_join(big: DataFrame, small: DataFrame, big_keys: list[str], small_keys: list[str],
                   condition: F.Column, how: str = "inner", null_safe: tuple[int, ...] = (),
                   threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """``big`` joined with ``small`` (inner or left anti) with hot keys of ``big`` split off.

    The two frames have distinct column names; ``big_keys`` and ``small_keys``
    name the matching key columns in order, ``null_safe`` the positions of keys
    where NULL matches NULL, and ``condition`` is the join condition itself.
    """
    hot = hot_keys(big, big_keys, threshold)
    hot_b = broadcast_if_small(hot)
    if hot_b is hot:
        return big.join(small, condition, how)
    small_hot = small.join(hot_b, _key_match(small_keys, null_safe), "left_semi")
    small_hot_b = broadcast_if_small(small_hot)
    if small_hot_b is small_hot:
        # The hot keys' partner rows are too many to broadcast: a plain join,
        # left to adaptive skew-join splitting.
        return big.join(small, condition, how)
    big_hot = big.join(hot_b, _key_match(big_keys, null_safe), "left_semi")
    big_cold = big.join(hot_b, _key_match(big_keys, null_safe), "left_anti")
    return big_cold.join(small, condition, how).unionByName(
        big_hot.join(small_hot_b, condition, how))
