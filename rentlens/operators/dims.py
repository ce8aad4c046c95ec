"""Small dimension handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that the jobs broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it has at most ``limit_rows`` rows.

    The district dimension has a fixed size, but it is still checked: above the
    limit the frame is returned unhinted and Spark plans a shuffle join.  The
    check counts at most ``limit_rows + 1`` rows.
    """
    return F.broadcast(df) if df.limit(limit_rows + 1).count() <= limit_rows else df


def district_names(districts: DataFrame) -> DataFrame:
    """``district_id, district`` of the dimension (one row per id), ready to broadcast."""
    return broadcast_if_small(districts.select("district_id", "district"))


def restrict_ids(districts: DataFrame, ids: list[int] | None) -> DataFrame:
    """Districts whose id is requested; no list or an empty one means all.

    Ids that the dimension does not have are ignored.
    """
    if ids:
        return districts.filter(F.col("district_id").isin([int(i) for i in ids]))
    return districts
