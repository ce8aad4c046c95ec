"""Repost clusters: ads that are the same flat under several ids or districts.

Two ads (a district and an id) are linked when they share an id in different
districts, or when their listings and details agree on the flat's signature:
normalised title, price in local money, floor area and room count.  Clusters
are the connected components of those links.  Each shared id or signature
links its ads to the group's smallest ad (a star, never all pairs), and the
components are complete however long a chain of reposts is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import prices
from rentlens.functions.text import U, WS, ustrip
from rentlens.operators.components import connected_components


def flat_signatures(cleaned: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (ad, signature) pairs of priced listings with details."""
    title = F.lower(F.regexp_replace(ustrip(F.col("title")), U + WS + "+", " "))
    listing = cleaned.select(
        "district", "card_id", title.alias("title_key"),
        prices.price_uzs(F.col("price_value"), F.col("price_currency")).alias("price_uzs")
    ).filter(F.col("card_id").isNotNull() & (F.col("title_key") != "")
             & F.col("price_uzs").isNotNull()).distinct()
    flat = details.select("district", "card_id", prices.area_value(F.col("area")).alias("area_value"),
                          "number_rooms").filter(
        F.col("card_id").isNotNull() & F.col("area_value").isNotNull()).distinct()
    joined = listing.join(flat, ["district", "card_id"])
    return joined.select(
        F.concat_ws("/", "district", "card_id").alias("ad"), "district", "card_id",
        F.to_json(F.struct("title_key", "price_uzs", "area_value", "number_rooms")).alias("signature"))


def _star_edges(members: DataFrame, group: str) -> DataFrame:
    """Links from every member of a group to the group's smallest member."""
    hub = members.groupBy(group).agg(F.min("ad").alias("hub"))
    return (members.join(hub, group).filter(F.col("ad") != F.col("hub"))
            .select(F.col("ad").alias("src"), F.col("hub").alias("dst")))


def repost_clusters(cleaned: DataFrame, details: DataFrame) -> DataFrame:
    """One row per ad in a cluster of two or more ads, with the cluster's key and size."""
    sigs = flat_signatures(cleaned, details).cache()
    ads = (cleaned.filter(F.col("card_id").isNotNull())
           .select(F.concat_ws("/", "district", "card_id").alias("ad"), "district", "card_id")
           .unionByName(sigs.select("ad", "district", "card_id")).distinct())
    edges = _star_edges(ads, "card_id").unionByName(_star_edges(sigs, "signature"))
    labels = connected_components(edges, "src", "dst").select(
        F.col("node").alias("ad"), F.col("component").alias("label"))

    members = labels.join(ads, "ad")
    sizes = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("ads"),
        F.countDistinct("card_id").alias("ids"),
        F.countDistinct("district").alias("districts"))
    return (members.join(sizes, "label").filter(F.col("ads") >= 2)
            .select(F.col("label").alias("cluster"), "district", "card_id",
                    F.col("ads").cast("bigint").alias("cluster_ads"),
                    F.col("ids").cast("bigint").alias("cluster_ids"),
                    F.col("districts").cast("bigint").alias("cluster_districts")))
