"""Links between similar sets, derived from how each set differs from the leader of its family.

Sets that may be similar are listed under common keys.  Each list is led by its most central
set, the one with the most company over all its lists, and only the leader is compared with
the others item by item.  What a set has more or less than its leader, its changes, gives
every other answer.  For n items and d changes its slack at p percent is
(100 - p) n - (100 + p) d, and two sets with o common changes are similar exactly when their
slacks and 2 (100 + p) o sum to 0 or more.  So if two sets share no change, each of them is
also similar to the set with the most slack, and one link to that set stands for all such
pairs.  Other links need common changes, and slack tells how many at least: lists of each
set's rarest changes lead to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.components import connected_components
from rentlens.session import stored


def shared_lists(sets: DataFrame) -> DataFrame:
    """``key, doc_id, company``: every list of two or more sets, and how many it holds."""
    listed = sets.select("doc_id", F.explode("keys").alias("key"))
    return stored(listed.join(listed.groupBy("key").agg(F.count(F.lit(1)).alias("company"))
                              .filter(F.col("company") > 1), "key"), "lists")


def around_leaders(sets: DataFrame) -> DataFrame:
    """``leader, doc_id``: each set with the most central set of every list that it shares."""
    return led(shared_lists(sets))


def led(shared: DataFrame) -> DataFrame:
    """``leader, doc_id``: the sets of ``shared_lists`` with the most central set of each list."""
    central = shared.groupBy("doc_id").agg(F.sum("company").alias("central"))
    leaders = shared.join(central, "doc_id").groupBy("key").agg(
        F.max(F.struct("central", "doc_id"))["doc_id"].alias("leader"))
    return shared.join(leaders, "key").select("leader", "doc_id").distinct()


def _changes(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members of each family with their changes against its leader and their slack."""
    own, led = sets.select("doc_id", "size", "shingles"), sets.select(
        F.col("doc_id").alias("leader"), F.col("shingles").alias("base"))
    changes = F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles"))
    return (families.join(own, "doc_id").join(led, "leader").select("leader", "doc_id", "size", changes.alias("changes"))
            .withColumn("slack", (100 - percent) * F.col("size") - (100 + percent) * F.size("changes")))


def _links_by_slack(members: DataFrame) -> DataFrame:
    """Links of each member with its leader, and with the other member that has the most slack."""
    best = members.groupBy("leader").agg(
        F.max(F.when(F.col("doc_id") == F.col("leader"), F.struct("slack", "doc_id"))).alias("first"),
        F.max(F.when(F.col("doc_id") != F.col("leader"), F.struct("slack", "doc_id"))).alias("second"))
    return (members.join(best, "leader")
            .select("doc_id", "slack", F.explode(F.array("first", "second")).alias("other"))
            .filter((F.col("slack") + F.col("other.slack") >= 0) & (F.col("doc_id") != F.col("other.doc_id")))
            .select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b")))


def _links_by_changes(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links between classes of sets that share some of their changes.

    Sets with o common changes share one among the rarest d - o + 1 of each.
    """
    step = 2 * (100 + percent)
    named = members.filter(F.col("doc_id") != F.col("leader")).join(classes, members["doc_id"] == classes["node"], "left").select(
        "leader", "doc_id", "slack", "changes", F.coalesce("component", "doc_id").alias("component"))
    # The most slack among the sets of other classes; families of one class have none and drop out.
    slacks = named.groupBy("leader", "component").agg(F.max("slack").alias("slack"))
    top = slacks.groupBy("leader").agg(F.max(F.struct("slack", "component")).alias("top"))
    rivals = (slacks.join(top, "leader").filter(F.col("component") != F.col("top.component"))
              .groupBy("leader").agg(F.first("top").alias("top"), F.max("slack").alias("next")))
    most = F.when(F.col("component") == F.col("top.component"), F.col("next")).otherwise(F.col("top.slack"))
    # At least one common change, and so many that even the partner with the most slack is reached.
    least = F.greatest(F.lit(1), F.ceil(-(F.col("slack") + F.col("most")) / step))
    open_sets = stored(named.join(rivals, "leader").withColumn("most", most)
                       .withColumn("prefix", F.size("changes") - least + 1).filter(F.col("prefix") > 0)
                       .select("leader", "doc_id", "slack", "changes", F.size("changes").alias("total"), "component", "prefix"), "open_sets")
    items = open_sets.select("leader", "doc_id", "component", F.explode("changes").alias("change"))
    # Only changes that several classes have can link two of them.
    counts = (items.groupBy("leader", "change").agg(F.count(F.lit(1)).alias("sets"), F.min("component").alias("low"),
                                                    F.max("component").alias("high"))
              .filter(F.col("low") != F.col("high")).select("leader", "change", "sets"))
    ordered = (items.join(counts, ["leader", "change"])
               .groupBy("leader", "doc_id").agg(F.array_sort(F.collect_list(F.struct("sets", "change"))).alias("common")))
    # Changes that no other class has come first in the order and lead nowhere.
    # Lists carry no changes, as those of a long text would be repeated in each of its lists.
    listed = stored(open_sets.drop("changes").join(ordered.withColumn("shared", F.size("common")), ["leader", "doc_id"])
                    .withColumn("reach", F.col("prefix") - (F.col("total") - F.col("shared"))).filter(F.col("reach") > 0)
                    .select("leader", "doc_id", "component", "slack", "shared",
                            F.posexplode(F.slice("common", F.lit(1), F.col("reach").cast("int"))).alias("at", "item"))
                    .select("leader", "doc_id", "component", "slack", (F.col("shared") - F.col("at")).alias("rest"),
                            F.col("item.change").alias("change")), "open_lists")
    several = (listed.groupBy("leader", "change").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter(F.col("low") != F.col("high")).select("leader", "change"))
    held = listed.join(several, ["leader", "change"])
    one, two = (held.select("leader", "change", F.col("doc_id").alias(side),
                            *(F.col(c).alias(f"{side}_{c}") for c in ("component", "slack", "rest"))) for side in ("a", "b"))
    # In the list of their first common change, two sets have no more in common than what either
    # has left from there on.  So the places in the order rule out most pairs of a list.
    within_reach = F.col("a_slack") + F.col("b_slack") + step * F.least("a_rest", "b_rest") >= 0
    pairs = one.join(two, ["leader", "change"]).filter(
        (F.col("a_component") < F.col("b_component")) & within_reach).select("leader", "a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(open_sets.select("leader", F.col("doc_id").alias(side), F.struct("slack", "changes").alias(f"{side}_set")),
                           ["leader", side])
    common = F.size(F.array_intersect("a_set.changes", "b_set.changes"))
    return pairs.filter(F.col("a_set.slack") + F.col("b_set.slack") + step * common >= 0).select("a", "b")


def linked_classes(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for every set that is linked with another one; no link is left out within a family.

    ``families`` comes from ``around_leaders``; ``sets`` holds ``doc_id``, ``size`` and the distinct ``shingles``.
    """
    members = stored(_changes(families, sets, percent), "members")
    classes = stored(connected_components(stored(_links_by_slack(members), "links"), "a", "b"), "classes")
    found = _links_by_changes(members, classes, percent).unionByName(
        classes.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return connected_components(stored(found, "links"), "a", "b")
