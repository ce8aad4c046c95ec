"""Rents beside those of comparable flats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.quantiles import weighted_median
from rentlens.session import stored

OFFER = ("district", "card_id", "number_rooms", "condition", "price_per_sq_meter")


def rent_vs_peers(pairs: DataFrame) -> DataFrame:
    """Each distinct offer with the number and median of its peers, and its ratio to that median.

    ``pairs`` holds priced rows with at least the columns of ``OFFER``.  Peers share district,
    rooms and condition, a missing number of rooms being a value of its own; an offer is its own
    peer.  Rows without an id or a finite rent are no offers.
    """
    finite = F.col("price_per_sq_meter") < float("inf")
    rooms = F.coalesce(F.col("number_rooms").cast("string"), F.lit("")).alias("rooms")
    offers = stored(pairs.filter(F.col("card_id").isNotNull() & finite).select(*OFFER).distinct()
                    .select("*", rooms, F.lit(1).alias("n")), "offers")
    group = ["district", "rooms", "condition"]
    medians = weighted_median(offers, group, "price_per_sq_meter", "n", "peer_median").withColumnRenamed("rows", "peers")
    return offers.join(medians, group).select(
        *OFFER, "peers", "peer_median", (F.col("price_per_sq_meter") / F.col("peer_median")).alias("ratio"))
