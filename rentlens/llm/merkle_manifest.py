"""A Merkle manifest of a table: one root digest, and a proof for every row.

Each group of rows forms a hash tree in which every two neighbours become one node; the
roots of the groups form a last tree above them.  The manifest stores node rows, each linked
to its parent.  To keep proofs short to climb, a node row leads ``STEP`` levels up at once
and holds the siblings on that way.  So the rows above the leaves are few, and a query that
climbs from all leaves at the same time takes few turns at any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import stored

STEP = 12

# ``path`` holds a node's siblings from the lowest level up, null where it has none.  The binary
# digits of its ``place``, from the last one on, tell whether it stands to their right.
# Digests travel as bytes, as they make up most of a climbing row, and every turn stores its rows.
_FOLD = """aggregate(transform(path, (sibling, level) -> struct(lower(hex(sibling)) AS digest, shiftright(place, level) % 2 AS on_right)),
    {start}, (below, sibling) -> sha2(concat(if(sibling.on_right = 1, sibling.digest, ''), below,
                                             if(sibling.on_right = 0, coalesce(sibling.digest, ''), '')), 256))"""
_PASSED = "aggregate(path, {start}, (below, sibling) -> concat(below, coalesce(sibling, X'')))"
CLIMB = f"""
WITH RECURSIVE climb (doc_id, tree, leaf, folded, siblings, parent) AS (
  SELECT doc_id, tree, unhex(leaf), unhex({_FOLD.format(start="found")}), {_PASSED.format(start="X''")}, parent
  FROM {{leaves}}
  UNION ALL
  SELECT doc_id, tree, leaf, unhex({_FOLD.format(start="lower(hex(folded))")}), {_PASSED.format(start="siblings")}, nodes.parent
  FROM climb JOIN {{nodes}} AS nodes ON climb.parent = nodes.node
)
SELECT doc_id, tree, lower(hex(leaf)) AS leaf, lower(hex(folded)) AS folded, sha2(lower(hex(siblings)), 256) AS proof FROM climb
WHERE parent = :top OR parent IS NULL
"""


@dataclass
class Manifest:
    """``leaves`` and ``nodes`` with their ways up, the root of each tree, and the root of all."""
    fields: list[str]
    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    top: str | None
    root: str | None


def leaf_digest(fields: list[str]) -> Column:
    """Digest of a row: each field as '-' if null, else its length in bytes, ':' and its text."""
    texts = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _placed(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its group, from 0, and the group's ``size``.

    The rows are sorted across all tasks, so no task holds a whole group.
    """
    by = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    rows = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                  .withColumn("row", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    spans = rows.groupBy("task", *group).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(F.col("task").alias("span_task"), *(F.col(c).alias(f"span_{c}") for c in group),
                         (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(whole).alias("size"))
    same = F.col("task") == F.col("span_task")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"span_{c}"))
    return rows.join(spans, same).withColumn("position", F.col("row") + F.col("shift")).drop(
        "row", "task", "shift", *spans.columns[:len(group) + 1])


def _name(height: int, tree: Column, position: Column) -> Column:
    return F.concat_ws("/", F.lit(height), tree, position)


def _raised(nodes: DataFrame, height: int, carried: list[str]) -> DataFrame:
    """Runs of 2 ** STEP neighbours joined into one node each: ``root`` and its ``members``.

    Every member gets its place in the run and its path, the siblings on its way up.
    """
    run = F.shiftright("position", STEP)
    runs = nodes.groupBy("tree", "size", run.alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", *carried))).alias("members"))
    # A tree of one node is complete; n nodes take as many levels as n - 1 has binary digits.
    left = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    steps = F.slice(F.sequence(F.lit(0), F.lit(STEP - 1)), F.lit(1), F.least(F.lit(STEP), left))

    def joined(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: F.sha2(
            F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256))

    runs = runs.withColumn("steps", steps).withColumn("levels", F.aggregate(
        "steps", F.array(F.transform("members", lambda m: m["digest"])),
        lambda levels, _: F.concat(levels, F.array(joined(F.element_at(levels, -1))))))

    def path(place: Column) -> Column:
        return F.transform("steps", lambda k: F.unhex(F.get(
            F.get("levels", k), F.floor(place / F.pow(F.lit(2), k)).cast("int").bitwiseXOR(F.lit(1)))))

    return runs.select(
        "tree", "run", F.ceil(F.col("size") / (1 << STEP)).alias("size"),
        F.element_at(F.element_at("levels", -1), 1).alias("root"), _name(height, F.col("tree"), F.col("run")).alias("parent"),
        F.transform("members", lambda m, i: F.struct(*(m[c].alias(c) for c in ("digest", *carried)),
                                                     i.alias("place"), path(i).alias("path"))).alias("members"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Tell rows with equal ids apart by the order of their digests."""
    return rows.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                   group: str = "lang") -> Manifest:
    """The manifest of ``docs``: a tree for each ``group`` with its rows by ``doc_id``.

    Nulls in any field, ``doc_id`` and ``group`` included, are values of their own and come
    first in order.  Rows with equal ids are ordered by their digests.  Columns outside
    ``fields`` don't count.  An empty table has no root.
    """
    leaves = stored(docs.select("doc_id", F.col(group).alias("group"), leaf_digest(list(fields)).alias("digest")), "leaves")
    leaves = _numbered(leaves)
    trees = _placed(leaves.select("group").distinct(), [], ["group"]).select(
        F.col("group").alias("tree_group"), F.col("position").alias("tree"))
    trees = stored(trees, "trees")
    nodes = _placed(leaves, ["group"], ["doc_id", "digest"]).join(trees, F.col("group").eqNullSafe(F.col("tree_group")))
    return _climbable(nodes, list(fields), trees.count())


def _climbable(leaves: DataFrame, fields: list[str], trees: int) -> Manifest:
    """All node rows, built up from the leaves until one node is left."""
    ways = []

    def raise_to_roots(nodes: DataFrame, carried: list[str]) -> DataFrame:
        while True:
            runs = stored(_raised(nodes, len(ways) + 1, carried), "runs")
            ways.append(runs.select("tree", "parent", F.inline("members")))
            nodes = runs.select("tree", "size", F.col("run").alias("position"), F.col("root").alias("digest"),
                                F.col("parent").alias("node"))
            if nodes.filter(F.col("size") > 1).isEmpty():
                return nodes
            carried = ["node"]

    subroots = raise_to_roots(leaves, ["doc_id", "nth"])
    number = F.lit(trees).cast("long")
    top = raise_to_roots(subroots.select(number.alias("tree"), number.alias("size"), F.col("tree").alias("position"),
                                         "digest", "node"), ["node"]).first()
    upper = ways[1].select("node", "parent", "place", "path")
    for way in ways[2:]:
        upper = upper.unionByName(way.select("node", "parent", "place", "path"))
    return Manifest(fields, ways[0].withColumnRenamed("digest", "leaf"), stored(upper, "nodes"),
                    subroots.select("tree", F.col("digest").alias("subroot")), *(top and (top.node, top.digest) or (None, None)))


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check every row of ``docs`` against the manifest of the table that it was copied from.

    ``doc_id``, the ``leaf``, ``subroot`` and ``root`` of the manifest, ``proof_sha256`` over
    the siblings on the way up, ``folded_root``, which the row as found gives with these
    siblings, and ``verified``, whether that is the root.  A row missing in ``docs`` has no
    folded root, a row that only ``docs`` has no leaf; neither is verified.  Of rows with
    equal ids, the first digest in order is checked against the first, and so on.
    """
    spark = docs.sparkSession
    found = _numbered(docs.select("doc_id", leaf_digest(manifest.fields).alias("digest"))).select(
        F.col("doc_id").alias("found_id"), F.col("nth").alias("found_nth"), F.col("digest").alias("found"))
    start = manifest.leaves.join(
        found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("nth") == F.col("found_nth")), "full").select(
            F.coalesce("doc_id", "found_id").alias("doc_id"), "tree", "leaf", "found", "place", "path", "parent")
    # By default a recursive query stops with an error at a million rows.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = stored(spark.sql(CLIMB, args={"top": manifest.top}, leaves=start, nodes=manifest.nodes), "climbed")
    finally:
        spark.conf.set(limit, before)
    return climbed.join(manifest.subroots, "tree", "left").select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"), F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), F.coalesce(F.col("folded") == F.lit(manifest.root), F.lit(False)).alias("verified"))
